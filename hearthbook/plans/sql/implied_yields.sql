WITH held AS (
    SELECT household_id, symbol, sum(market_value)::DECIMAL(18, 2) AS market_value
    FROM newest_positions WHERE broker = 'primary' GROUP BY ALL
), earned AS (
    SELECT household_id, symbol, sum(annual_income) AS earned
    FROM income_by_account
    SEMI JOIN (FROM newest_positions WHERE broker = 'primary') USING (household_id, account_key, symbol)
    GROUP BY ALL
)
SELECT household_id, symbol, market_value, coalesce(earned, 0)::DECIMAL(18, 2) AS annual_income,
       if(market_value > 0, annual_income::DOUBLE / market_value::DOUBLE, 0) AS implied_yield
FROM held LEFT JOIN earned USING (household_id, symbol)
