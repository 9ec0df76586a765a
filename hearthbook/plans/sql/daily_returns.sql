WITH filled AS (
    SELECT s.symbol, d.price_date,
           last_value(p.close IGNORE NULLS) OVER (PARTITION BY s.symbol ORDER BY d.price_date) AS close,
           p.close IS NULL AS carried
    FROM (SELECT symbol, min(price_date) AS first_date FROM scan_prices GROUP BY symbol) s
    JOIN (SELECT DISTINCT price_date FROM scan_prices) d ON d.price_date >= first_date
    LEFT JOIN scan_prices p ON p.symbol = s.symbol AND p.price_date = d.price_date
)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY price_date), 0) - 1 AS daily_return FROM filled
