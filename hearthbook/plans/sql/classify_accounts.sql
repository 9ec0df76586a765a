SELECT household_id, account_name, account_type, sum(market_value)::DECIMAL(18, 2) AS market_value
FROM build_holdings GROUP BY ALL
