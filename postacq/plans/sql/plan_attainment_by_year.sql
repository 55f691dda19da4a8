-- uses: ebitda_variance
SELECT year_no, count(*) AS rows, count(DISTINCT deal_id) AS deals,
       count(*) FILTER (WHERE delta > 0) AS shortfalls, count(*) FILTER (WHERE delta < 0) AS beats,
       count(*) FILTER (WHERE delta = 0) AS on_plan, count(*) FILTER (WHERE delta IS NULL) AS unknown,
       avg(delta_pct) AS mean_delta_pct
FROM ebitda_variance GROUP BY year_no
