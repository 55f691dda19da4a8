-- uses: monthly_panels
SELECT metric, name, deal_id, CAST(floor(month_offset / 12.0) AS INTEGER) AS year_index, sum(value) AS value
FROM monthly_panels
WHERE name IS NOT NULL AND deal_id IS NOT NULL
GROUP BY ALL
