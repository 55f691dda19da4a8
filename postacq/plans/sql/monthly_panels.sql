-- uses: deal_master, acquisition_date_audit, panel_values
WITH dated AS (
  SELECT v.block AS metric, v.name, m.deal_id, d.deal_date AS acquisition_date, v.month, v.value
  FROM panel_values v
  JOIN practice_map m ON m.name = v.name
  JOIN deal_master d ON d.deal_id = m.deal_id
  WHERE v.block = 'REVENUE' AND d.deal_date IS NOT NULL
  UNION ALL
  SELECT v.block, v.name, m.deal_id, a.deal_date, v.month, v.value
  FROM panel_values v
  JOIN acquisition_date_audit a ON a.name = v.name
  LEFT JOIN practice_map m ON m.name = v.name
  WHERE v.block IN ('GROSS PROFIT', 'EBITDA') AND a.deal_date IS NOT NULL
), offs AS (
  SELECT *, CAST(12 * (year(month) - year(acquisition_date)) + month(month) - month(acquisition_date) AS INTEGER) AS month_offset
  FROM dated
)
SELECT metric, name, deal_id, acquisition_date, month, month_offset,
       CAST(DATE '2000-01-01' + to_months(month_offset) AS DATE) AS relative_date, value
FROM offs
