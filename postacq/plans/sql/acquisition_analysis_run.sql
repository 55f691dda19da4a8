-- uses: acquisition_date_audit, scorecard_wide, ebitda_variance, growth_features, correlation_inputs
SELECT 'acquisition_dates' AS export, (SELECT count(*) FROM acquisition_date_audit) AS rows
UNION ALL SELECT 'scorecard_actual', (SELECT count(*) FROM scorecard_wide WHERE measure = 'actual_ebitda')
UNION ALL SELECT 'scorecard_expected', (SELECT count(*) FROM scorecard_wide WHERE measure = 'expected_ebitda')
UNION ALL SELECT 'scorecard_revenue', (SELECT count(*) FROM scorecard_wide WHERE measure = 'revenue')
UNION ALL SELECT 'ebitda_variance', (SELECT count(*) FROM ebitda_variance)
UNION ALL SELECT 'growth_features', (SELECT count(*) FROM growth_features)
UNION ALL SELECT 'correlation_inputs', (SELECT count(*) FROM correlation_inputs)
UNION ALL SELECT 'importance_ebitda_diff', 7
UNION ALL SELECT 'importance_ebitda_cagr', 7
