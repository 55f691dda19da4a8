-- uses: entity_sheets
WITH m AS (SELECT * FROM (VALUES ('revenue', 3), ('actual_ebitda', 4), ('expected_ebitda', 5)) t(measure, col)),
c AS (SELECT workbook, sheet, col,
             count(*) FILTER (WHERE number IS NOT NULL AND number <> 0) AS numeric,
             count(*) FILTER (WHERE number = 0) AS zero,
             count(*) FILTER (WHERE text IS NOT NULL) AS text
      FROM sheet_cells WHERE row BETWEEN 9 AND 13 GROUP BY ALL)
SELECT e.workbook, e.sheet, m.measure,
       CAST(coalesce(c.numeric, 0) AS INTEGER) AS numeric, CAST(coalesce(c.zero, 0) AS INTEGER) AS zero,
       CAST(5 - coalesce(c.numeric, 0) - coalesce(c.zero, 0) - coalesce(c.text, 0) AS INTEGER) AS blank,
       CAST(coalesce(c.text, 0) AS INTEGER) AS text
FROM entity_sheets e CROSS JOIN m
LEFT JOIN c ON c.workbook = e.workbook AND c.sheet = e.sheet AND c.col = m.col
