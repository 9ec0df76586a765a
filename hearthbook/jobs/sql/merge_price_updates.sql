SELECT symbol, price_date, arg_max(close, fetched_at) AS close, max(fetched_at) AS fetched_at,
       count(DISTINCT fetched_at) AS versions
FROM daily_prices WHERE isfinite(close) GROUP BY symbol, price_date
