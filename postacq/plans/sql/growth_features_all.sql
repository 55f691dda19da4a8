-- uses: deal_master, entity_sheets, sheet_series_wide, scorecards
WITH pairs AS (
  SELECT r.name, r.deal_id, r.year_index, r.revenue, e.actual_ebitda AS ebitda
  FROM scorecards r
  JOIN scorecards e ON e.name = r.name AND e.deal_id = r.deal_id AND e.year_index = r.year_index
  WHERE r.year_index IN (0, 2)
), f AS (
  SELECT a.name, a.deal_id, nullif(a.ebitda, 0) AS e1, nullif(a.revenue, 0) AS r1,
         nullif(b.ebitda, 0) AS e3, nullif(b.revenue, 0) AS r3
  FROM pairs a JOIN pairs b ON b.name = a.name AND b.deal_id = a.deal_id
  WHERE a.year_index = 0 AND b.year_index = 2
)
SELECT f.name, f.deal_id, e1 AS ebitda_y1, r1 AS revenue_y1, e3 AS ebitda_y3, r3 AS revenue_y3,
       e1 / r1 AS margin_y1, e3 / r3 AS margin_y3, r3 - r1 AS revenue_growth,
       e3 / r3 - e1 / r1 AS margin_expansion,
       CASE WHEN e3 / e1 > 0 THEN pow(e3 / e1, 0.5) - 1 WHEN e3 / e1 < 0 THEN -1.0 END AS ebitda_cagr,
       e3 - e1 AS ebitda_diff, d.multiple_paid
FROM f JOIN deal_master d ON d.deal_id = f.deal_id
