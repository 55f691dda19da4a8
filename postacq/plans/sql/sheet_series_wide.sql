-- uses: entity_sheets
WITH years AS (SELECT e.workbook, e.sheet, y.year_index
               FROM entity_sheets e CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS year_index) y),
vals AS (SELECT workbook, sheet, row - 9 AS year_index,
                max(CASE WHEN col = 3 THEN number END) AS revenue,
                max(CASE WHEN col = 4 THEN number END) AS actual_ebitda,
                max(CASE WHEN col = 5 THEN number END) AS expected_ebitda
         FROM sheet_cells WHERE row BETWEEN 9 AND 13 AND col BETWEEN 3 AND 5
         GROUP BY ALL)
SELECT y.workbook, y.sheet, CAST(y.year_index AS INTEGER) AS year_index, v.revenue, v.actual_ebitda, v.expected_ebitda
FROM years y LEFT JOIN vals v ON v.workbook = y.workbook AND v.sheet = y.sheet AND v.year_index = y.year_index
