-- uses: annual_summary
SELECT a.name, a.deal_id, a.revenue AS revenue_pre, b.revenue AS revenue_post,
       a.ebitda AS ebitda_pre, b.ebitda AS ebitda_post,
       b.revenue / nullif(a.revenue, 0) - 1 AS revenue_growth, b.ebitda - a.ebitda AS ebitda_change
FROM annual_summary a JOIN annual_summary b ON b.name = a.name AND b.deal_id = a.deal_id
WHERE a.year_index = -1 AND b.year_index = 0
