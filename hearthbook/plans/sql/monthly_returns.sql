SELECT *, if(monthly_return IS NULL, NULL, product(1 + monthly_return) OVER (PARTITION BY symbol ORDER BY month_end))
              AS growth
FROM (SELECT symbol, month_end,
             close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY month_end), 0) - 1 AS monthly_return
      FROM month_end_prices)
