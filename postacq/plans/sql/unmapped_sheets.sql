-- uses: entity_sheets
SELECT workbook, sheet, sheet_index FROM entity_sheets e
WHERE NOT EXISTS (SELECT 1 FROM scorecard_map m WHERE m.name = e.sheet AND m.deal_id IS NOT NULL)
