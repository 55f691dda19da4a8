-- uses: ebitda_variance
SELECT name, deal_id,
       avg(delta_pct) FILTER (WHERE year_no = 1) AS delta_pct_y1,
       avg(delta_pct) FILTER (WHERE year_no = 2) AS delta_pct_y2,
       avg(delta_pct) FILTER (WHERE year_no = 3) AS delta_pct_y3,
       avg(delta_pct) FILTER (WHERE year_no = 4) AS delta_pct_y4,
       avg(delta_pct) FILTER (WHERE year_no = 5) AS delta_pct_y5
FROM ebitda_variance GROUP BY name, deal_id
