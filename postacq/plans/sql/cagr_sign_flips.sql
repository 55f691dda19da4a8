-- uses: growth_features_all
SELECT name, deal_id, ebitda_y1, ebitda_y3, ebitda_cagr FROM growth_features_all
WHERE sign(ebitda_y1) * sign(ebitda_y3) < 0
