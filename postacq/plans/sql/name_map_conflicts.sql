SELECT name, list_sort(list_distinct(list(deal_id))) AS deal_ids, count(*) AS rows
FROM practice_map GROUP BY name HAVING count(DISTINCT deal_id) >= 2
