WITH edges AS (
    (SELECT DISTINCT 'first' AS edge, month_end FROM monthly_returns ORDER BY month_end LIMIT 2)
    UNION ALL
    (SELECT DISTINCT 'last' AS edge, month_end FROM monthly_returns ORDER BY month_end DESC LIMIT 2)
)
SELECT symbol, edge, month_end, growth
FROM (SELECT symbol, unnest((SELECT list(edges) FROM edges), recursive := true) FROM watched_symbols)
LEFT JOIN monthly_returns USING (symbol, month_end)
