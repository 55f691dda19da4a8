-- uses: annual_summary
SELECT name, deal_id, year_index, gross_profit / nullif(revenue, 0) AS gross_margin,
       ebitda / nullif(revenue, 0) AS ebitda_margin
FROM annual_summary
