-- uses: scorecards, deal_master
WITH s AS (SELECT DISTINCT workbook, name, deal_id FROM scorecards),
c AS (SELECT workbook, sheet, date FROM sheet_cells WHERE row = 4 AND col = 3)
SELECT s.workbook, s.name, s.deal_id, c.date AS sheet_date, d.deal_date,
       CAST(d.deal_date - c.date AS INTEGER) AS days_diff
FROM s LEFT JOIN c ON c.workbook = s.workbook AND c.sheet = s.name
LEFT JOIN deal_master d ON d.deal_id = s.deal_id
