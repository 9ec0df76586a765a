SELECT m.symbol, m.month_end, count(w.monthly_return) AS months,
       if(months = 12, avg(w.monthly_return), NULL) AS mean_return,
       if(months = 12, stddev_samp(w.monthly_return), NULL) AS volatility
FROM monthly_returns m
JOIN monthly_returns w ON w.symbol = m.symbol AND date_diff('month', w.month_end, m.month_end) BETWEEN 0 AND 11
GROUP BY m.symbol, m.month_end
