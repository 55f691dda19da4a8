-- uses: ebitda_variance, scorecards
WITH y AS (SELECT DISTINCT deal_id, year_no FROM ebitda_variance),
s AS (SELECT deal_id, CAST(year_index + 1 AS INTEGER) AS year_no, CAST(count(*) AS INTEGER) AS sheets,
             sum(expected_ebitda) AS expected_ebitda, sum(actual_ebitda) AS actual_ebitda
      FROM (SELECT DISTINCT workbook, name, deal_id, year_index, expected_ebitda, actual_ebitda FROM scorecards)
      GROUP BY ALL)
SELECT y.deal_id, y.year_no, coalesce(s.sheets, 0) AS sheets, s.expected_ebitda, s.actual_ebitda,
       s.expected_ebitda - s.actual_ebitda AS shortfall,
       (s.expected_ebitda - s.actual_ebitda) / nullif(s.expected_ebitda, 0) AS shortfall_pct
FROM y LEFT JOIN s ON s.deal_id = y.deal_id AND s.year_no = y.year_no
