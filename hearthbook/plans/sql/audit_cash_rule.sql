SELECT trim(p.symbol, $white_space) AS symbol, count(DISTINCT household_id) AS households, count(*) AS line_count,
       sum(n.market_value)::DECIMAL(18, 2) AS market_value
FROM newest_positions n JOIN position_lines p USING (household_id, broker, exported_at, line_no)
WHERE broker = 'secondary' AND n.symbol = 'CASH'
  AND trim(p.symbol, $white_space) IN (SELECT symbol FROM merge_price_updates WHERE close > 0
                                       GROUP BY symbol HAVING count(DISTINCT close) >= 2)
GROUP BY 1
