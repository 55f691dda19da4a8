-- uses: driver_table
SELECT 'total_consideration' AS "column", count(total_consideration) AS n, avg(total_consideration) AS mean, stddev_pop(total_consideration) AS std_pop FROM driver_table
UNION ALL SELECT 'multiple_paid', count(multiple_paid), avg(multiple_paid), stddev_pop(multiple_paid) FROM driver_table
UNION ALL SELECT 'chairs', count(chairs), avg(chairs), stddev_pop(chairs) FROM driver_table
UNION ALL SELECT 'revenue_split', count(revenue_split), avg(revenue_split), stddev_pop(revenue_split) FROM driver_table
UNION ALL SELECT 'multiple_5y', count(multiple_5y), avg(multiple_5y), stddev_pop(multiple_5y) FROM driver_table
UNION ALL SELECT 'sites', count(sites), avg(sites), stddev_pop(sites) FROM driver_table
UNION ALL SELECT 'earn_out_period', count(earn_out_period), avg(earn_out_period), stddev_pop(earn_out_period) FROM driver_table
UNION ALL SELECT 'deferred_payment', count(deferred_payment), avg(deferred_payment), stddev_pop(deferred_payment) FROM driver_table
UNION ALL SELECT 'ebitda_y1', count(ebitda_y1), avg(ebitda_y1), stddev_pop(ebitda_y1) FROM driver_table
UNION ALL SELECT 'revenue_y1', count(revenue_y1), avg(revenue_y1), stddev_pop(revenue_y1) FROM driver_table
UNION ALL SELECT 'ebitda_y3', count(ebitda_y3), avg(ebitda_y3), stddev_pop(ebitda_y3) FROM driver_table
UNION ALL SELECT 'revenue_y3', count(revenue_y3), avg(revenue_y3), stddev_pop(revenue_y3) FROM driver_table
UNION ALL SELECT 'margin_y1', count(margin_y1), avg(margin_y1), stddev_pop(margin_y1) FROM driver_table
UNION ALL SELECT 'margin_y3', count(margin_y3), avg(margin_y3), stddev_pop(margin_y3) FROM driver_table
UNION ALL SELECT 'revenue_growth', count(revenue_growth), avg(revenue_growth), stddev_pop(revenue_growth) FROM driver_table
UNION ALL SELECT 'margin_expansion', count(margin_expansion), avg(margin_expansion), stddev_pop(margin_expansion) FROM driver_table
UNION ALL SELECT 'ebitda_cagr', count(ebitda_cagr), avg(ebitda_cagr), stddev_pop(ebitda_cagr) FROM driver_table
UNION ALL SELECT 'ebitda_diff', count(ebitda_diff), avg(ebitda_diff), stddev_pop(ebitda_diff) FROM driver_table
