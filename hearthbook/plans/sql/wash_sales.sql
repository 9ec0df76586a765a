WITH losses AS (
    SELECT household_id, broker, account_name, symbol, sold_at, sum(quantity) FILTER (gain < -0.005) AS shares,
           -sum(gain) FILTER (gain < -0.005) AS loss,
           coalesce(sum(quantity) FILTER (sold_at::DATE - acquired_at::DATE <= 30), 0) AS resold
    FROM realized_gains GROUP BY 1, 2, 3, 4, 5
), compared AS (
    SELECT *, (
        SELECT sum(shares_after - shares_before) FROM inferred_trades t
        WHERE is_purchase AND t.household_id = losses.household_id AND t.symbol = losses.symbol
          AND abs(exported_at::DATE - sold_at::DATE) <= 30
    ) - resold AS bought
    FROM losses WHERE loss IS NOT NULL
)
SELECT household_id, broker, account_name, symbol, sold_at, shares::DECIMAL(24, 6) AS quantity, loss,
       least(bought, shares)::DECIMAL(24, 6) AS replaced, loss * replaced::DOUBLE / shares::DOUBLE AS loss_at_risk
FROM compared WHERE bought > 0
