-- uses: scorecards, deal_master
WITH s AS (SELECT DISTINCT workbook, name, deal_id FROM scorecards),
c AS (SELECT workbook, sheet, number FROM sheet_cells WHERE row = 5 AND col = 6)
SELECT s.workbook, s.name, s.deal_id, c.number AS sheet_price, d.total_consideration,
       CASE WHEN c.number IS NOT NULL AND d.total_consideration IS NOT NULL THEN c.number = d.total_consideration END AS matches
FROM s LEFT JOIN c ON c.workbook = s.workbook AND c.sheet = s.name
LEFT JOIN deal_master d ON d.deal_id = s.deal_id
