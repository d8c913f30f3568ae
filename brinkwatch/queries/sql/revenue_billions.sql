SELECT
    (row_number() OVER (PARTITION BY ticker ORDER BY year DESC))::INTEGER AS line_no,
    ticker, year,
    round((revenue / 1e9)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS revenue_billions,
    round((net_income / 1e9)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS net_income_billions
FROM income_statement
