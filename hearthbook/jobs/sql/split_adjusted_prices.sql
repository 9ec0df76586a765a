WITH smoothed AS (
    SELECT *, CASE WHEN count(*) OVER nearby = 5 THEN median(ln(close)) OVER nearby END AS level
    FROM scan_prices WHERE close > 0
    WINDOW nearby AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), stepped AS (
    SELECT *, lag(level) OVER by_date - level AS step, lag(ln(close)) OVER by_date - ln(close) AS jump
    FROM smoothed WINDOW by_date AS (PARTITION BY symbol ORDER BY price_date)
), ratios AS (
    SELECT unnest([forward, 1 / forward]) AS ratio FROM (SELECT unnest([1.5, 2, 3, 4, 5, 10])::DOUBLE AS forward)
), judged AS (
    SELECT symbol, price_date, close AS raw_close, (
        SELECT coalesce(arg_min(ratio, abs(size - ln(ratio))), 1) FROM ratios WHERE abs(size - ln(ratio)) <= 0.11
    ) AS split_ratio
    FROM (SELECT *, CASE WHEN abs(jump - step) < abs(jump) / 3 THEN jump ELSE step END AS size FROM stepped)
)
SELECT *, raw_close / coalesce(product(split_ratio) OVER (
    PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
), 1) AS adjusted_close
FROM judged
