-- uses: growth_features
SELECT 'ebitda_y1' AS feature, count(ebitda_y1) AS n, avg(ebitda_y1) AS mean, min(ebitda_y1) AS minimum, max(ebitda_y1) AS maximum FROM growth_features
UNION ALL SELECT 'revenue_y1', count(revenue_y1), avg(revenue_y1), min(revenue_y1), max(revenue_y1) FROM growth_features
UNION ALL SELECT 'ebitda_y3', count(ebitda_y3), avg(ebitda_y3), min(ebitda_y3), max(ebitda_y3) FROM growth_features
UNION ALL SELECT 'revenue_y3', count(revenue_y3), avg(revenue_y3), min(revenue_y3), max(revenue_y3) FROM growth_features
UNION ALL SELECT 'margin_y1', count(margin_y1), avg(margin_y1), min(margin_y1), max(margin_y1) FROM growth_features
UNION ALL SELECT 'margin_y3', count(margin_y3), avg(margin_y3), min(margin_y3), max(margin_y3) FROM growth_features
UNION ALL SELECT 'revenue_growth', count(revenue_growth), avg(revenue_growth), min(revenue_growth), max(revenue_growth) FROM growth_features
UNION ALL SELECT 'margin_expansion', count(margin_expansion), avg(margin_expansion), min(margin_expansion), max(margin_expansion) FROM growth_features
UNION ALL SELECT 'ebitda_cagr', count(ebitda_cagr), avg(ebitda_cagr), min(ebitda_cagr), max(ebitda_cagr) FROM growth_features
UNION ALL SELECT 'ebitda_diff', count(ebitda_diff), avg(ebitda_diff), min(ebitda_diff), max(ebitda_diff) FROM growth_features
