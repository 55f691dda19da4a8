-- uses: monthly_panels
SELECT metric, CAST(year(acquisition_date) AS INTEGER) AS vintage,
       CAST(floor(month_offset / 12.0) AS INTEGER) AS year_index,
       count(DISTINCT name) AS practices, sum(value) AS total
FROM monthly_panels WHERE name IS NOT NULL AND deal_id IS NOT NULL GROUP BY ALL
