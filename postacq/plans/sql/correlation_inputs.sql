-- uses: driver_table
SELECT deal_id, multiple_paid, ebitda_cagr, ebitda_y3, ebitda_diff FROM driver_table
