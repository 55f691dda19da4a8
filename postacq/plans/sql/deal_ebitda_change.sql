-- uses: deal_year_plan
SELECT l.deal_id, l.actual_ebitda AS ebitda_y3, f.actual_ebitda AS ebitda_y1,
       l.actual_ebitda - f.actual_ebitda AS ebitda_diff
FROM deal_year_plan l JOIN deal_year_plan f ON f.deal_id = l.deal_id
WHERE l.year_no = 3 AND f.year_no = 1
