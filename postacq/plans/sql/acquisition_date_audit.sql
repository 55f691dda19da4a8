-- uses: deal_master
SELECT m.deal_id, p.name, p.sheet_date, d.deal_date
FROM panel_lines p
JOIN practice_map m ON m.name = p.name
JOIN deal_master d ON d.deal_id = m.deal_id
WHERE p.block = 'REVENUE'
