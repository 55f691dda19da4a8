-- Non-missing month values of every panel line, one row per line and month.
SELECT block, name, CAST(strptime(label, 'm_%Y_%m') AS DATE) AS month, value
FROM (UNPIVOT (SELECT * EXCLUDE (sheet_date, status) FROM panel_lines)
      ON COLUMNS('^m_[0-9]{4}_[0-9]{2}$') INTO NAME label VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value)
