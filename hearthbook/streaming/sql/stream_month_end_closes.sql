SELECT symbol, last_day(price_date) AS month_end, price_date, fetched_at, close FROM merge_price_updates
QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol, month_end)
