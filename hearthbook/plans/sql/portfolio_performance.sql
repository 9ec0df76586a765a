WITH periods AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY household_id, broker ORDER BY exported_at) AS previous_at
    FROM (SELECT DISTINCT household_id, broker, exported_at FROM position_lines WHERE broker IN ('primary', 'secondary'))
    QUALIFY previous_at IS NOT NULL
), positive AS (
    SELECT * FROM merge_price_updates WHERE close > 0 AND symbol <> 'CASH'
), starts AS (
    SELECT p.household_id, p.broker, p.exported_at, sum(market_value) AS start_value,
           sum(market_value * coalesce(later.close / earlier.close, 1)) AS held_value
    FROM periods p
    JOIN conform_positions c ON (c.household_id, c.broker, c.exported_at) = (p.household_id, p.broker, p.previous_at)
    ASOF LEFT JOIN positive earlier ON earlier.symbol = c.symbol AND earlier.price_date <= CAST(p.previous_at AS DATE)
    ASOF LEFT JOIN positive later ON later.symbol = c.symbol AND later.price_date <= CAST(p.exported_at AS DATE)
    GROUP BY ALL
), ends AS (
    SELECT household_id, broker, exported_at, sum(market_value) AS end_value FROM conform_positions GROUP BY ALL
)
SELECT household_id, broker, exported_at, previous_at,
       CAST(coalesce(starts.start_value, 0) AS DECIMAL(18, 2)) AS start_value,
       CAST(coalesce(ends.end_value, 0) AS DECIMAL(18, 2)) AS end_value,
       coalesce(starts.held_value, 0) AS held_value,
       coalesce(ends.end_value, 0) - coalesce(starts.held_value, 0) AS net_flow,
       product(CASE WHEN starts.start_value > 0 THEN starts.held_value / starts.start_value ELSE 1 END)
           OVER (PARTITION BY household_id, broker ORDER BY exported_at) AS growth
FROM periods
LEFT JOIN starts USING (household_id, broker, exported_at)
LEFT JOIN ends USING (household_id, broker, exported_at)
