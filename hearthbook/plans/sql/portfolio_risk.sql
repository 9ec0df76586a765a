WITH covered AS (
    SELECT household_id, symbol, sum(market_value) AS worth
    FROM build_holdings WHERE symbol <> 'CASH' GROUP BY ALL HAVING worth > 0
), by_month AS (
    SELECT household_id, month_end, count(*) AS symbols, sum(worth) AS all_worth,
           sum(worth * monthly_return) / sum(worth) AS earned
    FROM covered JOIN recent_returns USING (symbol) GROUP BY ALL
)
SELECT household_id, coalesce(max(symbols), 0) AS covered_symbols,
       coalesce(max(all_worth), 0)::DECIMAL(18, 2) AS covered_value,
       avg(earned) AS mean_return, stddev_samp(earned) AS volatility
FROM (SELECT DISTINCT household_id FROM build_holdings) LEFT JOIN by_month USING (household_id)
GROUP BY household_id
