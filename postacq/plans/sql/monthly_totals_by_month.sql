-- uses: monthly_panels
SELECT metric, strftime(month, '%Y-%m') AS month_label, sum(value) AS total, count(DISTINCT name) AS practices
FROM monthly_panels GROUP BY ALL
