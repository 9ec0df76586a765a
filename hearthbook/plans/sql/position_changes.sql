WITH steps AS (
    SELECT *, lag(exported_at) OVER (PARTITION BY household_id, broker ORDER BY exported_at) AS previous_at
    FROM position_exports QUALIFY previous_at IS NOT NULL
), held AS (
    SELECT household_id, broker, exported_at AS held_at, account_name, symbol, sum(quantity) AS quantity
    FROM conform_positions WHERE symbol <> 'CASH' GROUP BY ALL
), compared AS (
    SELECT household_id, broker, exported_at, account_name, symbol, previous_at,
           max(quantity) FILTER (held_at = previous_at) AS earlier,
           max(quantity) FILTER (held_at = exported_at) AS later
    FROM steps JOIN held USING (household_id, broker)
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
       CASE WHEN earlier IS NULL THEN 'opened' WHEN later IS NULL THEN 'closed'
            WHEN later > earlier THEN 'increased' ELSE 'reduced' END AS movement,
       coalesce(earlier, 0)::DECIMAL(24, 6) AS old_quantity, coalesce(later, 0)::DECIMAL(24, 6) AS new_quantity
FROM compared WHERE earlier IS DISTINCT FROM later
