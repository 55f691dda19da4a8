-- uses: entity_sheets, sheet_series_wide, scorecards
SELECT 'revenue' AS measure, workbook, name, deal_id,
       max(revenue) FILTER (WHERE year_index = 0) AS y0, max(revenue) FILTER (WHERE year_index = 1) AS y1,
       max(revenue) FILTER (WHERE year_index = 2) AS y2, max(revenue) FILTER (WHERE year_index = 3) AS y3,
       max(revenue) FILTER (WHERE year_index = 4) AS y4
FROM (SELECT *, row_number() OVER (PARTITION BY workbook, name, deal_id, year_index) AS copy FROM scorecards) GROUP BY workbook, name, deal_id, copy
UNION ALL
SELECT 'actual_ebitda', workbook, name, deal_id,
       max(actual_ebitda) FILTER (WHERE year_index = 0), max(actual_ebitda) FILTER (WHERE year_index = 1),
       max(actual_ebitda) FILTER (WHERE year_index = 2), max(actual_ebitda) FILTER (WHERE year_index = 3),
       max(actual_ebitda) FILTER (WHERE year_index = 4)
FROM (SELECT *, row_number() OVER (PARTITION BY workbook, name, deal_id, year_index) AS copy FROM scorecards) GROUP BY workbook, name, deal_id, copy
UNION ALL
SELECT 'expected_ebitda', workbook, name, deal_id,
       max(expected_ebitda) FILTER (WHERE year_index = 0), max(expected_ebitda) FILTER (WHERE year_index = 1),
       max(expected_ebitda) FILTER (WHERE year_index = 2), max(expected_ebitda) FILTER (WHERE year_index = 3),
       max(expected_ebitda) FILTER (WHERE year_index = 4)
FROM (SELECT *, row_number() OVER (PARTITION BY workbook, name, deal_id, year_index) AS copy FROM scorecards) GROUP BY workbook, name, deal_id, copy
