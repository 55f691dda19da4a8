-- uses: deal_year_plan
SELECT c.deal_id, c.year_no, c.actual_ebitda, p.actual_ebitda AS prior_ebitda,
       c.actual_ebitda - p.actual_ebitda AS change
FROM deal_year_plan c JOIN deal_year_plan p ON p.deal_id = c.deal_id AND p.year_no = c.year_no - 1
