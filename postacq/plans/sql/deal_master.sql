-- Deal register without units rows and unpriced deals; NaN terms become NULL.
SELECT deal_id, deal_date, practices AS name,
       CASE WHEN isnan(total_consideration) THEN NULL ELSE total_consideration END AS total_consideration,
       CASE WHEN isnan(multiple_paid) THEN NULL ELSE multiple_paid END AS multiple_paid,
       CASE WHEN isnan(chairs) THEN NULL ELSE chairs END AS chairs,
       CASE WHEN isnan(revenue_split) THEN NULL ELSE revenue_split END AS revenue_split,
       CASE WHEN isnan(multiple_5y) THEN NULL ELSE multiple_5y END AS multiple_5y,
       CASE WHEN isnan(sites) THEN NULL ELSE sites END AS sites,
       CASE WHEN isnan(earn_out_period) THEN NULL ELSE earn_out_period END AS earn_out_period,
       CASE WHEN isnan(deferred_payment) THEN NULL ELSE deferred_payment END AS deferred_payment
FROM deal_terms
WHERE src_row <> 1 AND total_consideration IS NOT NULL AND NOT isnan(total_consideration)
