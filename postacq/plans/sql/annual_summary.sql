-- uses: annual_rollup
SELECT r.name, r.deal_id, r.year_index, r.value AS revenue, g.value AS gross_profit, e.value AS ebitda
FROM annual_rollup r
JOIN annual_rollup g ON g.name = r.name AND g.year_index = r.year_index AND g.metric = 'GROSS PROFIT'
JOIN annual_rollup e ON e.name = r.name AND e.year_index = r.year_index AND e.metric = 'EBITDA'
WHERE r.metric = 'REVENUE'
