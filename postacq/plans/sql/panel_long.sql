SELECT block AS metric, name, sheet_date, CAST(strptime(label, 'm_%Y_%m') AS DATE) AS month,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM (SELECT * EXCLUDE (status) FROM panel_lines)
     UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS('^m_[0-9]{4}_[0-9]{2}$')))
