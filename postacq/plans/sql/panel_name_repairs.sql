WITH m AS (SELECT DISTINCT name, deal_id FROM practice_map WHERE deal_id IS NOT NULL),
n AS (SELECT name FROM m UNION SELECT name FROM panel_lines WHERE name IS NOT NULL),
p AS (SELECT name, regexp_replace(regexp_replace(lower(nfc_normalize(name)), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
                                  '[\s\v\x{85}\p{Z}]+', ' ', 'g') AS form FROM n),
l AS (SELECT name, count(*) AS lines FROM panel_lines
      WHERE name IS NOT NULL AND name <> 'TOTAL' AND name NOT IN (SELECT name FROM m) GROUP BY name)
SELECT l.name, l.lines, coalesce(list_sort(list(DISTINCT m.name) FILTER (m.name IS NOT NULL)), []) AS map_names,
       coalesce(list_sort(list(DISTINCT m.deal_id) FILTER (m.deal_id IS NOT NULL)), []) AS deal_ids
FROM l JOIN p a ON a.name = l.name LEFT JOIN (p b JOIN m ON m.name = b.name) ON b.form = a.form
GROUP BY l.name, l.lines
