WITH l AS (SELECT row_number() OVER () AS line, * FROM (SELECT DISTINCT * FROM panel_lines WHERE name IS NOT NULL AND name <> 'TOTAL')),
f AS (SELECT block, name, CAST(strptime(label, 'm_%Y_%m') AS DATE) AS month, sum(value) AS value
      FROM (UNPIVOT (SELECT * EXCLUDE (sheet_date, status) FROM l) ON COLUMNS('^m_[0-9]{4}_[0-9]{2}$') INTO NAME label VALUE value)
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT a.block AS metric, a.month, count(*) AS practices, sum(a.value) AS value, sum(b.value) AS prior_value,
       CASE WHEN sum(b.value) > 0 THEN sum(a.value) / sum(b.value) - 1 END AS growth
FROM f a JOIN f b ON b.block = a.block AND b.name = a.name AND a.month = b.month + INTERVAL 1 YEAR
GROUP BY a.block, a.month
