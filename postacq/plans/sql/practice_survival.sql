-- uses: monthly_panels
WITH practices AS (
  SELECT name, deal_id, acquisition_date, max(month_offset) FILTER (month < DATE '2020-03-01') AS length,
         count(*) FILTER (month >= DATE '2020-03-01') = 0 AS stopped
  FROM monthly_panels
  WHERE metric = 'REVENUE' AND name IS NOT NULL AND deal_id IS NOT NULL AND month_offset >= 0
  GROUP BY ALL HAVING length IS NOT NULL
), months AS (SELECT CAST(unnest(range(0, (SELECT max(length) + 1 FROM practices))) AS INTEGER) AS month_offset),
risk AS (
  SELECT month_offset, count(*) AS at_risk, count(*) FILTER (length = month_offset AND stopped) AS stopped
  FROM months JOIN practices ON length >= month_offset GROUP BY month_offset
)
SELECT month_offset, at_risk, stopped, product(1 - stopped / at_risk) OVER (ORDER BY month_offset) AS share_reporting FROM risk
