WITH days AS (
    SELECT household_id,
           unnest(generate_series(min(exported_at)::DATE, DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS value_date
    FROM position_exports GROUP BY household_id
), in_force AS (
    SELECT household_id, value_date, broker, max(exported_at) AS exported_at
    FROM days JOIN position_exports USING (household_id)
    WHERE isodow(value_date) <= 5 AND exported_at::DATE <= value_date
    GROUP BY ALL
), held AS (
    SELECT *, if(symbol <> 'CASH' AND quantity <> 0, symbol, NULL) AS priced_symbol
    FROM in_force LEFT JOIN conform_positions USING (household_id, broker, exported_at)
)
SELECT household_id, value_date, sum(coalesce(quantity * close, market_value::DOUBLE, 0)) AS portfolio_value,
       count(close) AS priced_lines, count(line_no) - count(close) AS unpriced_lines
FROM held
ASOF LEFT JOIN (FROM merge_price_updates WHERE close > 0) p ON p.symbol = priced_symbol AND value_date >= price_date
GROUP BY ALL
