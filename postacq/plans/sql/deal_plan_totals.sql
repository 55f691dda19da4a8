-- uses: ebitda_variance
WITH d AS (SELECT DISTINCT deal_id, year_no, expected_ebitda, actual_ebitda FROM ebitda_variance
           WHERE expected_ebitda IS NOT NULL AND actual_ebitda IS NOT NULL),
t AS (SELECT deal_id, CAST(count(DISTINCT year_no) AS INTEGER) AS years,
             sum(expected_ebitda) AS expected_total, sum(actual_ebitda) AS actual_total
      FROM d GROUP BY deal_id)
SELECT deal_id, years, expected_total, actual_total, expected_total - actual_total AS shortfall,
       (expected_total - actual_total) / nullif(expected_total, 0) AS shortfall_pct
FROM t
