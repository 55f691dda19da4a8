-- uses: driver_table
SELECT deal_id,
       CAST((total_consideration - (SELECT avg(total_consideration) FROM driver_table)) / nullif((SELECT stddev_pop(total_consideration) FROM driver_table), 0) AS DOUBLE) AS total_consideration,
       CAST((multiple_paid - (SELECT avg(multiple_paid) FROM driver_table)) / nullif((SELECT stddev_pop(multiple_paid) FROM driver_table), 0) AS DOUBLE) AS multiple_paid,
       CAST((chairs - (SELECT avg(chairs) FROM driver_table)) / nullif((SELECT stddev_pop(chairs) FROM driver_table), 0) AS DOUBLE) AS chairs,
       CAST((revenue_split - (SELECT avg(revenue_split) FROM driver_table)) / nullif((SELECT stddev_pop(revenue_split) FROM driver_table), 0) AS DOUBLE) AS revenue_split,
       CAST((multiple_5y - (SELECT avg(multiple_5y) FROM driver_table)) / nullif((SELECT stddev_pop(multiple_5y) FROM driver_table), 0) AS DOUBLE) AS multiple_5y,
       CAST((sites - (SELECT avg(sites) FROM driver_table)) / nullif((SELECT stddev_pop(sites) FROM driver_table), 0) AS DOUBLE) AS sites,
       CAST((earn_out_period - (SELECT avg(earn_out_period) FROM driver_table)) / nullif((SELECT stddev_pop(earn_out_period) FROM driver_table), 0) AS DOUBLE) AS earn_out_period,
       CAST((deferred_payment - (SELECT avg(deferred_payment) FROM driver_table)) / nullif((SELECT stddev_pop(deferred_payment) FROM driver_table), 0) AS DOUBLE) AS deferred_payment,
       CAST((ebitda_y1 - (SELECT avg(ebitda_y1) FROM driver_table)) / nullif((SELECT stddev_pop(ebitda_y1) FROM driver_table), 0) AS DOUBLE) AS ebitda_y1,
       CAST((revenue_y1 - (SELECT avg(revenue_y1) FROM driver_table)) / nullif((SELECT stddev_pop(revenue_y1) FROM driver_table), 0) AS DOUBLE) AS revenue_y1,
       CAST((ebitda_y3 - (SELECT avg(ebitda_y3) FROM driver_table)) / nullif((SELECT stddev_pop(ebitda_y3) FROM driver_table), 0) AS DOUBLE) AS ebitda_y3,
       CAST((revenue_y3 - (SELECT avg(revenue_y3) FROM driver_table)) / nullif((SELECT stddev_pop(revenue_y3) FROM driver_table), 0) AS DOUBLE) AS revenue_y3,
       CAST((margin_y1 - (SELECT avg(margin_y1) FROM driver_table)) / nullif((SELECT stddev_pop(margin_y1) FROM driver_table), 0) AS DOUBLE) AS margin_y1,
       CAST((margin_y3 - (SELECT avg(margin_y3) FROM driver_table)) / nullif((SELECT stddev_pop(margin_y3) FROM driver_table), 0) AS DOUBLE) AS margin_y3,
       CAST((revenue_growth - (SELECT avg(revenue_growth) FROM driver_table)) / nullif((SELECT stddev_pop(revenue_growth) FROM driver_table), 0) AS DOUBLE) AS revenue_growth,
       CAST((margin_expansion - (SELECT avg(margin_expansion) FROM driver_table)) / nullif((SELECT stddev_pop(margin_expansion) FROM driver_table), 0) AS DOUBLE) AS margin_expansion,
       CAST((ebitda_cagr - (SELECT avg(ebitda_cagr) FROM driver_table)) / nullif((SELECT stddev_pop(ebitda_cagr) FROM driver_table), 0) AS DOUBLE) AS ebitda_cagr,
       CAST((ebitda_diff - (SELECT avg(ebitda_diff) FROM driver_table)) / nullif((SELECT stddev_pop(ebitda_diff) FROM driver_table), 0) AS DOUBLE) AS ebitda_diff
FROM driver_table
