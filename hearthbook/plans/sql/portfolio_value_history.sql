WITH in_force AS (
    SELECT d.household_id, d.exported_at::DATE AS snapshot_date, e.broker, max(e.exported_at) AS exported_at
    FROM position_exports d
    JOIN position_exports e ON e.household_id = d.household_id AND e.exported_at::DATE <= d.exported_at::DATE
    GROUP BY ALL
), sums AS (
    SELECT household_id, snapshot_date, coalesce(sum(market_value), 0)::DECIMAL(18, 2) AS market_value,
           coalesce(sum(cost_basis), 0)::DECIMAL(18, 2) AS cost_basis
    FROM in_force LEFT JOIN conform_positions USING (household_id, broker, exported_at)
    GROUP BY ALL
)
SELECT *, (market_value - cost_basis)::DECIMAL(18, 2) AS gain,
       (market_value - lag(market_value) OVER (PARTITION BY household_id ORDER BY snapshot_date))::DECIMAL(18, 2)
           AS value_change
FROM sums
