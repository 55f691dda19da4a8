-- uses: entity_sheets, sheet_series_wide
WITH p AS (SELECT workbook, sheet, number AS price FROM sheet_cells WHERE row = 5 AND col = 6)
SELECT s.workbook, s.sheet, s.year_index, p.price / nullif(s.expected_ebitda, 0) AS implied_multiple
FROM sheet_series_wide s LEFT JOIN p ON p.workbook = s.workbook AND p.sheet = s.sheet
