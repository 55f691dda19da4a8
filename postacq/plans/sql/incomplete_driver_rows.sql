-- uses: driver_zscores
SELECT deal_id, missing, CAST(len(missing) AS INTEGER) AS n_missing
FROM (SELECT deal_id, list_filter([CASE WHEN total_consideration IS NULL THEN 'total_consideration' END, CASE WHEN multiple_paid IS NULL THEN 'multiple_paid' END, CASE WHEN chairs IS NULL THEN 'chairs' END, CASE WHEN revenue_split IS NULL THEN 'revenue_split' END, CASE WHEN multiple_5y IS NULL THEN 'multiple_5y' END, CASE WHEN sites IS NULL THEN 'sites' END, CASE WHEN earn_out_period IS NULL THEN 'earn_out_period' END, CASE WHEN deferred_payment IS NULL THEN 'deferred_payment' END, CASE WHEN ebitda_y1 IS NULL THEN 'ebitda_y1' END, CASE WHEN revenue_y1 IS NULL THEN 'revenue_y1' END, CASE WHEN ebitda_y3 IS NULL THEN 'ebitda_y3' END, CASE WHEN revenue_y3 IS NULL THEN 'revenue_y3' END, CASE WHEN margin_y1 IS NULL THEN 'margin_y1' END, CASE WHEN margin_y3 IS NULL THEN 'margin_y3' END, CASE WHEN revenue_growth IS NULL THEN 'revenue_growth' END, CASE WHEN margin_expansion IS NULL THEN 'margin_expansion' END, CASE WHEN ebitda_cagr IS NULL THEN 'ebitda_cagr' END, CASE WHEN ebitda_diff IS NULL THEN 'ebitda_diff' END], lambda x: x IS NOT NULL) AS missing FROM driver_zscores)
WHERE len(missing) > 0
