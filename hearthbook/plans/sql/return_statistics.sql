SELECT symbol, count(monthly_return) AS months, avg(monthly_return) AS mean_return,
       stddev_samp(monthly_return) AS volatility
FROM watched_symbols LEFT JOIN monthly_returns USING (symbol) GROUP BY symbol
