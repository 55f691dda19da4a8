-- uses: annual_rollup, scorecards
WITH p AS (SELECT deal_id, year_index, sum(value) AS panel_ebitda FROM annual_rollup
           WHERE metric = 'EBITDA' AND year_index BETWEEN 0 AND 4 GROUP BY ALL),
s AS (SELECT deal_id, year_index, sum(actual_ebitda) AS scorecard_ebitda FROM scorecards GROUP BY ALL)
SELECT coalesce(p.deal_id, s.deal_id) AS deal_id, coalesce(p.year_index, s.year_index) AS year_index,
       p.panel_ebitda, s.scorecard_ebitda, s.scorecard_ebitda - p.panel_ebitda AS diff
FROM p FULL JOIN s ON s.deal_id = p.deal_id AND s.year_index = p.year_index
