-- uses: annual_rollup
WITH e AS (SELECT * FROM annual_rollup WHERE metric = 'EBITDA'),
s AS (SELECT deal_id, arg_min(value, name) AS v FROM e WHERE year_index = 0 GROUP BY deal_id),
t AS (SELECT deal_id, arg_min(value, name) AS v FROM e WHERE year_index = 2 GROUP BY deal_id),
d AS (SELECT DISTINCT deal_id FROM e)
SELECT d.deal_id, s.v AS ebitda_start, t.v AS ebitda_end,
       CASE WHEN t.v / nullif(s.v, 0) > 0 THEN pow(t.v / s.v, 0.5) - 1 END AS ebitda_cagr
FROM d LEFT JOIN s ON s.deal_id = d.deal_id LEFT JOIN t ON t.deal_id = d.deal_id
