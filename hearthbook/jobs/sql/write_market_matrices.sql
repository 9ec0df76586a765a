SELECT household_id, statistic,
       dense_rank() OVER (PARTITION BY household_id ORDER BY symbol_a)::INTEGER AS row_no,
       dense_rank() OVER (PARTITION BY household_id ORDER BY symbol_b)::INTEGER AS column_no,
       symbol_a, symbol_b, value
FROM market_statistics WHERE statistic IN ('corr', 'cov')
