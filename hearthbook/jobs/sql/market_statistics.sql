SELECT household_id, unnest(['mean', 'std', 'income']) AS statistic, symbol AS symbol_a, '' AS symbol_b,
       unnest([mean_return, volatility, amount::DOUBLE]) AS value
FROM (SELECT DISTINCT * FROM watchlists) JOIN return_statistics USING (symbol) JOIN prior_year_dividends USING (symbol)
UNION ALL
SELECT household_id, unnest(['corr', 'cov']), symbol_a, symbol_b, unnest([correlation, covariance])
FROM watchlist_pairs JOIN return_pair_stats USING (symbol_a, symbol_b)
