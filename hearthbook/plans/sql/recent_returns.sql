-- The returns of the panel's last 24 months, for the symbols that have all of them.
SELECT symbol, month_end, monthly_return
FROM monthly_returns
WHERE date_diff('month', month_end, (SELECT max(month_end) FROM monthly_returns)) < 24
QUALIFY count(monthly_return) OVER (PARTITION BY symbol) = 24
