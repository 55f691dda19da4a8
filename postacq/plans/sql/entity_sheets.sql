-- Visible sheets numbered per workbook; the first twelve are helper sheets.
SELECT workbook, sheet, sheet_index, position
FROM (SELECT workbook, sheet, sheet_index,
             CAST(row_number() OVER (PARTITION BY workbook ORDER BY sheet_index) AS INTEGER) AS position
      FROM workbook_sheets WHERE state = 'visible')
WHERE position >= 13
