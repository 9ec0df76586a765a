WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY price_date) AS peak, close / peak - 1 AS fall
    FROM scan_prices WHERE close > 0
), worst AS (SELECT symbol, min(fall) AS drawdown FROM falls GROUP BY symbol), troughs AS (
    SELECT symbol, min(price_date) AS trough_date, arg_min(peak, price_date) AS top
    FROM falls JOIN worst USING (symbol) WHERE drawdown < 0 AND fall - drawdown <= 1e-12 GROUP BY symbol
)
SELECT symbol, drawdown, min(price_date) FILTER (close = top) AS peak_date, trough_date,
       min(price_date) FILTER (close >= top AND price_date > trough_date) AS recovery_date
FROM falls JOIN worst USING (symbol) LEFT JOIN troughs USING (symbol)
GROUP BY symbol, drawdown, trough_date
