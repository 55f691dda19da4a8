WITH plain AS (
  SELECT block, name, sheet_date, status,
         CASE WHEN isnan(COLUMNS('^m_[0-9]{4}_[0-9]{2}$')) THEN NULL ELSE COLUMNS('^m_[0-9]{4}_[0-9]{2}$') END AS "\0"
  FROM panel_lines WHERE name IS NOT NULL
), lines AS (SELECT row_number() OVER () AS line, * FROM (SELECT DISTINCT * FROM plain)),
figures AS (
  SELECT block, name, CAST(strptime(label, 'm_%Y_%m') AS DATE) AS month, value
  FROM (UNPIVOT (SELECT * EXCLUDE (sheet_date, status) FROM lines) ON COLUMNS('^m_[0-9]{4}_[0-9]{2}$') INTO NAME label VALUE value)
)
SELECT block AS metric, month, sum(value) FILTER (name = 'TOTAL') AS total_value, sum(value) FILTER (name <> 'TOTAL') AS lines_value,
       round(sum(value) FILTER (name = 'TOTAL') - sum(value) FILTER (name <> 'TOTAL'), 2) AS difference,
       count(DISTINCT name) FILTER (name <> 'TOTAL') AS practices
FROM figures GROUP BY block, month
