-- uses: deal_master
WITH d AS (SELECT DISTINCT deal_id, deal_date, total_consideration FROM deal_master
           WHERE deal_id IS NOT NULL AND deal_date IS NOT NULL AND total_consideration > 0),
l AS (SELECT row_number() OVER () AS line, * FROM (SELECT DISTINCT * FROM panel_lines WHERE block = 'EBITDA')),
v AS (SELECT name, CAST(strptime(label, 'm_%Y_%m') AS DATE) AS month, value
      FROM (UNPIVOT (SELECT * EXCLUDE (sheet_date, status) FROM l) ON COLUMNS('^m_[0-9]{4}_[0-9]{2}$') INTO NAME label VALUE value)
      WHERE value IS NOT NULL AND NOT isnan(value)),
e AS (SELECT d.*, datediff('month', deal_date, month) AS month_offset, sum(value) AS value
      FROM v JOIN (SELECT DISTINCT * FROM practice_map) m ON m.name = v.name JOIN d ON d.deal_id = m.deal_id
      WHERE datediff('month', deal_date, month) >= 0 GROUP BY ALL),
r AS (SELECT *, sum(value) OVER (PARTITION BY deal_id, deal_date, total_consideration ORDER BY month_offset) AS so_far FROM e)
SELECT d.deal_id, d.deal_date, d.total_consideration, coalesce(sum(r.value), 0) AS ebitda_to_date,
       coalesce(sum(r.value), 0) / d.total_consideration AS recovered_share,
       CAST(min(r.month_offset) FILTER (r.so_far >= r.total_consideration) AS INTEGER) AS payback_offset
FROM d LEFT JOIN r USING (deal_id, deal_date, total_consideration)
GROUP BY d.deal_id, d.deal_date, d.total_consideration
