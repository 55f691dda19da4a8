-- uses: driver_table
SELECT multiple_paid, count(*) AS rows, avg(ebitda_cagr) AS mean_ebitda_cagr,
       avg(ebitda_diff) AS mean_ebitda_diff, count(ebitda_diff) AS with_features
FROM driver_table WHERE multiple_paid IS NOT NULL GROUP BY multiple_paid
