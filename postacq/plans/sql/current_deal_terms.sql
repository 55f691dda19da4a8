WITH entries AS (
  SELECT DISTINCT deal_id, source_file, src_row, deal_date, practices AS name,
         CASE WHEN isnan(total_consideration) THEN NULL ELSE total_consideration END AS total_consideration,
         CASE WHEN isnan(multiple_paid) THEN NULL ELSE multiple_paid END AS multiple_paid,
         CASE WHEN isnan(chairs) THEN NULL ELSE chairs END AS chairs,
         CASE WHEN isnan(revenue_split) THEN NULL ELSE revenue_split END AS revenue_split,
         CASE WHEN isnan(multiple_5y) THEN NULL ELSE multiple_5y END AS multiple_5y,
         CASE WHEN isnan(sites) THEN NULL ELSE sites END AS sites,
         CASE WHEN isnan(earn_out_period) THEN NULL ELSE earn_out_period END AS earn_out_period,
         CASE WHEN isnan(deferred_payment) THEN NULL ELSE deferred_payment END AS deferred_payment
  FROM deal_terms WHERE deal_id IS NOT NULL AND src_row <> 1
), counted AS (
  SELECT deal_id, count(DISTINCT (source_file, src_row)) AS entries, count(DISTINCT source_file) AS registers
  FROM entries GROUP BY deal_id
), latest AS (
  SELECT * EXCLUDE (source_file, src_row) FROM entries
  QUALIFY row_number() OVER (PARTITION BY deal_id, source_file ORDER BY src_row DESC) = 1
), versions AS (SELECT DISTINCT * FROM latest),
settled AS (SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY deal_id) = 1)
SELECT c.deal_id, CAST(c.entries AS BIGINT) AS entries, c.registers, s.deal_id IS NOT NULL AS settled, s.* EXCLUDE (deal_id)
FROM counted c LEFT JOIN settled s ON s.deal_id = c.deal_id
