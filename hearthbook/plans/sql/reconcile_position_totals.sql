SELECT household_id, exported_at, account_name,
       (sum(coalesce(market_value, 0)) FILTER (symbol = 'Positions Total'))::DECIMAL(18, 2) AS reported,
       coalesce(sum(market_value) FILTER (symbol <> 'Positions Total'), 0)::DECIMAL(18, 2) AS computed,
       (computed - reported)::DECIMAL(18, 2) AS difference,
       CASE WHEN reported IS NULL THEN 'no_total' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM clean_money
WHERE broker = 'primary' AND account_name IS NOT NULL
GROUP BY household_id, exported_at, account_name
