-- uses: correlation_inputs
SELECT column_a, column_b, n, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation
FROM (
SELECT 'multiple_paid' AS column_a, 'multiple_paid' AS column_b, count(*) FILTER (WHERE multiple_paid IS NOT NULL AND multiple_paid IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE multiple_paid IS NOT NULL AND multiple_paid IS NOT NULL) >= 2 THEN corr(multiple_paid, multiple_paid) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'multiple_paid' AS column_a, 'ebitda_cagr' AS column_b, count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_cagr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_cagr IS NOT NULL) >= 2 THEN corr(multiple_paid, ebitda_cagr) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'multiple_paid' AS column_a, 'ebitda_y3' AS column_b, count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_y3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_y3 IS NOT NULL) >= 2 THEN corr(multiple_paid, ebitda_y3) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'multiple_paid' AS column_a, 'ebitda_diff' AS column_b, count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_diff IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE multiple_paid IS NOT NULL AND ebitda_diff IS NOT NULL) >= 2 THEN corr(multiple_paid, ebitda_diff) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_cagr' AS column_a, 'multiple_paid' AS column_b, count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND multiple_paid IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND multiple_paid IS NOT NULL) >= 2 THEN corr(ebitda_cagr, multiple_paid) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_cagr' AS column_a, 'ebitda_cagr' AS column_b, count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_cagr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_cagr IS NOT NULL) >= 2 THEN corr(ebitda_cagr, ebitda_cagr) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_cagr' AS column_a, 'ebitda_y3' AS column_b, count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_y3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_y3 IS NOT NULL) >= 2 THEN corr(ebitda_cagr, ebitda_y3) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_cagr' AS column_a, 'ebitda_diff' AS column_b, count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_diff IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_cagr IS NOT NULL AND ebitda_diff IS NOT NULL) >= 2 THEN corr(ebitda_cagr, ebitda_diff) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_y3' AS column_a, 'multiple_paid' AS column_b, count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND multiple_paid IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND multiple_paid IS NOT NULL) >= 2 THEN corr(ebitda_y3, multiple_paid) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_y3' AS column_a, 'ebitda_cagr' AS column_b, count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_cagr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_cagr IS NOT NULL) >= 2 THEN corr(ebitda_y3, ebitda_cagr) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_y3' AS column_a, 'ebitda_y3' AS column_b, count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_y3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_y3 IS NOT NULL) >= 2 THEN corr(ebitda_y3, ebitda_y3) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_y3' AS column_a, 'ebitda_diff' AS column_b, count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_diff IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_y3 IS NOT NULL AND ebitda_diff IS NOT NULL) >= 2 THEN corr(ebitda_y3, ebitda_diff) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_diff' AS column_a, 'multiple_paid' AS column_b, count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND multiple_paid IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND multiple_paid IS NOT NULL) >= 2 THEN corr(ebitda_diff, multiple_paid) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_diff' AS column_a, 'ebitda_cagr' AS column_b, count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_cagr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_cagr IS NOT NULL) >= 2 THEN corr(ebitda_diff, ebitda_cagr) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_diff' AS column_a, 'ebitda_y3' AS column_b, count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_y3 IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_y3 IS NOT NULL) >= 2 THEN corr(ebitda_diff, ebitda_y3) END AS correlation FROM correlation_inputs
UNION ALL SELECT 'ebitda_diff' AS column_a, 'ebitda_diff' AS column_b, count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_diff IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ebitda_diff IS NOT NULL AND ebitda_diff IS NOT NULL) >= 2 THEN corr(ebitda_diff, ebitda_diff) END AS correlation FROM correlation_inputs
)
