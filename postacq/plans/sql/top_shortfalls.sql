-- uses: ebitda_variance
WITH t AS (SELECT deal_id, sum(delta) AS total_shortfall, CAST(count(DISTINCT year_no) AS INTEGER) AS years
           FROM ebitda_variance WHERE delta IS NOT NULL GROUP BY deal_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_shortfall DESC, deal_id) AS INTEGER) AS rank, * FROM t)
SELECT rank, deal_id, total_shortfall, years FROM r WHERE rank <= 20
