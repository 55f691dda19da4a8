-- uses: deal_master, entity_sheets, sheet_series_wide, scorecards
SELECT d.deal_id, s.year_index, s.actual_ebitda AS modeled_ebitda
FROM deal_master d JOIN scorecards s ON s.deal_id = d.deal_id
