WITH r AS (SELECT * FROM deal_terms WHERE src_row <> 1),
flags AS (
  SELECT source_file, src_row, deal_id, 'null_deal_id' AS issue FROM r WHERE deal_id IS NULL
  UNION ALL SELECT source_file, src_row, deal_id, 'no_consideration' FROM r WHERE total_consideration IS NULL OR isnan(total_consideration)
  UNION ALL SELECT source_file, src_row, deal_id, 'null_deal_date' FROM r WHERE deal_date IS NULL
  UNION ALL SELECT source_file, src_row, deal_id, 'nan_value' FROM r
    WHERE coalesce(isnan(total_consideration) OR isnan(multiple_paid) OR isnan(chairs) OR isnan(revenue_split)
       OR isnan(multiple_5y) OR isnan(sites) OR isnan(earn_out_period) OR isnan(deferred_payment), false)
),
dup AS (SELECT source_file, src_row, deal_id, 'duplicate_row' AS issue
        FROM (SELECT *, count(*) OVER (PARTITION BY deal_id, deal_date, practices, total_consideration, multiple_paid, chairs,
                     revenue_split, multiple_5y, sites, earn_out_period, deferred_payment, source_file, src_row) AS c FROM r)
        WHERE c > 1),
con AS (SELECT source_file, src_row, deal_id, 'conflicting_terms' AS issue
        FROM r WHERE deal_id IN (
          SELECT deal_id FROM (SELECT DISTINCT deal_id, deal_date, practices, total_consideration, multiple_paid, chairs,
                                      revenue_split, multiple_5y, sites, earn_out_period, deferred_payment
                               FROM r WHERE deal_id IS NOT NULL)
          GROUP BY deal_id HAVING count(*) > 1))
SELECT * FROM flags UNION ALL SELECT * FROM dup UNION ALL SELECT * FROM con
