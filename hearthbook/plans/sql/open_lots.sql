WITH trades AS (
    SELECT *, coalesce(max(shares_after) FILTER (NOT is_purchase) OVER (
        PARTITION BY household_id, broker, account_name, symbol
    ), 0) AS sold
    FROM inferred_trades
)
SELECT household_id, broker, account_name, symbol, exported_at AS acquired_at,
       (shares_after - greatest(shares_before, sold))::DECIMAL(24, 6) AS quantity, quantity::DOUBLE * price AS cost
FROM trades WHERE is_purchase AND shares_after > sold
