-- uses: ebitda_variance, acquisition_date_audit
SELECT CAST(year(a.deal_date) AS INTEGER) AS vintage, v.year_no, count(*) AS rows,
       count(*) FILTER (WHERE v.delta > 0) AS shortfalls, count(*) FILTER (WHERE v.delta < 0) AS beats,
       sum(v.expected_ebitda) FILTER (WHERE v.expected_ebitda IS NOT NULL AND v.actual_ebitda IS NOT NULL) AS sum_expected,
       sum(v.actual_ebitda) FILTER (WHERE v.expected_ebitda IS NOT NULL AND v.actual_ebitda IS NOT NULL) AS sum_actual
FROM ebitda_variance v JOIN acquisition_date_audit a ON a.deal_id = v.deal_id
GROUP BY ALL
