-- uses: deal_master
SELECT 'total_consideration' AS term, count(total_consideration) AS n, avg(total_consideration) AS mean, stddev_pop(total_consideration) AS std_pop, min(total_consideration) AS minimum, max(total_consideration) AS maximum FROM deal_master
UNION ALL SELECT 'multiple_paid', count(multiple_paid), avg(multiple_paid), stddev_pop(multiple_paid), min(multiple_paid), max(multiple_paid) FROM deal_master
UNION ALL SELECT 'chairs', count(chairs), avg(chairs), stddev_pop(chairs), min(chairs), max(chairs) FROM deal_master
UNION ALL SELECT 'revenue_split', count(revenue_split), avg(revenue_split), stddev_pop(revenue_split), min(revenue_split), max(revenue_split) FROM deal_master
UNION ALL SELECT 'multiple_5y', count(multiple_5y), avg(multiple_5y), stddev_pop(multiple_5y), min(multiple_5y), max(multiple_5y) FROM deal_master
UNION ALL SELECT 'sites', count(sites), avg(sites), stddev_pop(sites), min(sites), max(sites) FROM deal_master
UNION ALL SELECT 'earn_out_period', count(earn_out_period), avg(earn_out_period), stddev_pop(earn_out_period), min(earn_out_period), max(earn_out_period) FROM deal_master
UNION ALL SELECT 'deferred_payment', count(deferred_payment), avg(deferred_payment), stddev_pop(deferred_payment), min(deferred_payment), max(deferred_payment) FROM deal_master
