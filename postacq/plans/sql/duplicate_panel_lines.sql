WITH g AS (SELECT *, count(*) AS copies FROM panel_lines GROUP BY ALL)
SELECT block, name, copies FROM g WHERE copies > 1
