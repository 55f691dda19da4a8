-- uses: panel_values
WITH l AS (SELECT block, name, count(*) AS lines FROM panel_lines WHERE name IS NOT NULL GROUP BY ALL),
m AS (SELECT block, name, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months
      FROM panel_values WHERE name IS NOT NULL GROUP BY ALL)
SELECT l.block, l.name, l.lines, m.first_month, m.last_month, CAST(coalesce(m.months, 0) AS INTEGER) AS months,
       CAST(coalesce(12 * (year(m.last_month) - year(m.first_month)) + month(m.last_month) - month(m.first_month) + 1 - m.months, 0) AS INTEGER) AS gaps
FROM l LEFT JOIN m ON m.block = l.block AND m.name = l.name
