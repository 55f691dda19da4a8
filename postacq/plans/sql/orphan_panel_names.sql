-- uses: deal_master
WITH l AS (SELECT block, name, count(*) AS lines FROM panel_lines WHERE name IS NOT NULL AND name <> 'TOTAL' GROUP BY ALL)
SELECT block, name, lines,
       CASE WHEN NOT EXISTS (SELECT 1 FROM practice_map m WHERE m.name = l.name AND m.deal_id IS NOT NULL) THEN 'unmapped'
            ELSE 'no_deal' END AS reason
FROM l
WHERE NOT EXISTS (SELECT 1 FROM practice_map m JOIN deal_master d ON d.deal_id = m.deal_id WHERE m.name = l.name)
