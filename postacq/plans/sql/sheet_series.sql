-- uses: entity_sheets, sheet_series_wide
SELECT workbook, sheet, 'revenue' AS measure, year_index, revenue AS value FROM sheet_series_wide
UNION ALL SELECT workbook, sheet, 'actual_ebitda', year_index, actual_ebitda FROM sheet_series_wide
UNION ALL SELECT workbook, sheet, 'expected_ebitda', year_index, expected_ebitda FROM sheet_series_wide
