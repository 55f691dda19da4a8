-- uses: deal_master, acquisition_date_audit, mature_cohort, entity_sheets, sheet_series_wide, scorecards, growth_features_all
SELECT d.deal_id, d.total_consideration, d.multiple_paid, d.chairs, d.revenue_split, d.multiple_5y,
       d.sites, d.earn_out_period, d.deferred_payment,
       g.ebitda_y1, g.revenue_y1, g.ebitda_y3, g.revenue_y3, g.margin_y1, g.margin_y3,
       g.revenue_growth, g.margin_expansion, g.ebitda_cagr, g.ebitda_diff
FROM deal_master d LEFT JOIN growth_features_all g ON g.deal_id = d.deal_id
WHERE d.deal_id IN (SELECT deal_id FROM mature_cohort)
