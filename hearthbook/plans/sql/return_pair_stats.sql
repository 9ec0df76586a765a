WITH listed AS (SELECT DISTINCT symbol_a, symbol_b FROM watchlist_pairs), shared AS (
    SELECT symbol_a, symbol_b, a.monthly_return AS x, b.monthly_return AS y
    FROM listed
    JOIN monthly_returns a ON a.symbol = symbol_a
    JOIN monthly_returns b ON b.symbol = symbol_b AND b.month_end = a.month_end
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT symbol_a, symbol_b, count(x) AS months,
       if(least(count(DISTINCT x), count(DISTINCT y)) > 1, corr(x, y), NULL) AS correlation,
       CASE WHEN correlation IS NOT NULL THEN covar_samp(x, y) WHEN months > 1 THEN 0 END AS covariance
FROM listed LEFT JOIN shared USING (symbol_a, symbol_b) GROUP BY symbol_a, symbol_b
