-- uses: monthly_panels
SELECT month_offset, sum(value) FILTER (WHERE metric = 'REVENUE') AS revenue,
       sum(value) FILTER (WHERE metric = 'EBITDA') AS ebitda,
       sum(value) FILTER (WHERE metric = 'EBITDA') / nullif(sum(value) FILTER (WHERE metric = 'REVENUE'), 0) AS margin,
       count(DISTINCT name) FILTER (WHERE metric = 'REVENUE') AS practices
FROM monthly_panels
WHERE month_offset BETWEEN -24 AND 59 AND metric IN ('REVENUE', 'EBITDA')
GROUP BY month_offset
