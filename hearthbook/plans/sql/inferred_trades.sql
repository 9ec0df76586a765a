WITH listed AS (
    SELECT household_id, broker, account_name, symbol, exported_at, sum(quantity) AS quantity,
           sum(cost_basis) AS cost_basis, bool_or(quantity = 0) AS is_unknown
    FROM conform_positions WHERE symbol <> 'CASH' GROUP BY ALL
), held AS (
    SELECT household_id, broker, account_name, symbol, exported_at, cost_basis,
           greatest(coalesce(quantity, 0), 0) AS holding
    FROM (SELECT DISTINCT household_id, broker, account_name, symbol FROM listed)
    JOIN position_exports USING (household_id, broker)
    LEFT JOIN listed USING (household_id, broker, account_name, symbol, exported_at)
    WHERE is_unknown IS NOT true
), changed AS (
    SELECT *, holding - lag(holding, 1, 0) OVER (
        PARTITION BY household_id, broker, account_name, symbol ORDER BY exported_at
    ) AS change
    FROM held QUALIFY change <> 0
)
SELECT household_id, broker, account_name, symbol, exported_at, change > 0 AS is_purchase,
       sum(abs(change)) OVER so_far - abs(change) AS shares_before, sum(abs(change)) OVER so_far AS shares_after,
       CASE WHEN change = holding THEN cost_basis::DOUBLE / holding::DOUBLE ELSE (
           SELECT arg_max(close, price_date) FROM merge_price_updates p
           WHERE p.symbol = changed.symbol AND close > 0 AND price_date <= exported_at::DATE
       ) END AS price
FROM changed
WINDOW so_far AS (PARTITION BY household_id, broker, account_name, symbol, change > 0 ORDER BY exported_at)
