-- uses: deal_master, acquisition_date_audit, panel_values, monthly_panels, annual_rollup, entity_sheets, sheet_series_wide, scorecards
SELECT r.name, r.deal_id, CAST(r.year_index + 1 AS INTEGER) AS year_no,
       a.actual_ebitda, e.expected_ebitda,
       e.expected_ebitda - a.actual_ebitda AS delta,
       (e.expected_ebitda - a.actual_ebitda) / nullif(e.expected_ebitda, 0) AS delta_pct
FROM annual_rollup r
LEFT JOIN scorecards e ON e.deal_id = r.deal_id AND e.year_index = r.year_index
LEFT JOIN scorecards a ON a.deal_id = r.deal_id AND a.year_index = r.year_index
LEFT JOIN acquisition_date_audit d ON d.deal_id = r.deal_id
WHERE r.metric = 'EBITDA' AND r.year_index + 1 BETWEEN 1 AND 5
  AND CAST(d.deal_date + to_years(CAST(r.year_index + 1 AS INTEGER)) AS DATE) < DATE '2020-03-01'
ORDER BY r.deal_id, year_no
