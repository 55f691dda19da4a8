-- uses: unmapped_sheets, deal_master
WITH s AS (
  SELECT u.workbook, u.sheet, d.date AS sheet_date, p.number AS sheet_price
  FROM unmapped_sheets u
  LEFT JOIN sheet_cells d ON d.workbook = u.workbook AND d.sheet = u.sheet AND d.row = 4 AND d.col = 3
  LEFT JOIN sheet_cells p ON p.workbook = u.workbook AND p.sheet = u.sheet AND p.row = 5 AND p.col = 6),
f AS (
  SELECT s.*, coalesce(list_sort(list(DISTINCT m.deal_id) FILTER (m.deal_id IS NOT NULL)), []) AS deal_ids
  FROM s LEFT JOIN deal_master m ON m.deal_date = s.sheet_date AND m.total_consideration = s.sheet_price
  GROUP BY ALL)
SELECT *, CASE WHEN len(deal_ids) = 1 THEN deal_ids[1] END AS deal_id FROM f
