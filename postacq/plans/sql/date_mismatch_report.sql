-- uses: acquisition_date_audit
SELECT deal_id, name, sheet_date, deal_date, CAST(deal_date - sheet_date AS INTEGER) AS days_diff
FROM acquisition_date_audit
WHERE NOT coalesce(sheet_date = deal_date, false)
