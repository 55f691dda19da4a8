-- uses: deal_master, acquisition_date_audit, mature_cohort, entity_sheets, sheet_series_wide, scorecards, growth_features_all
SELECT * FROM growth_features_all WHERE deal_id IN (SELECT deal_id FROM mature_cohort)
