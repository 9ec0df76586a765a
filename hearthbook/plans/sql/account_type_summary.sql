SELECT c.*, if(c.market_value = 0, 0, 100 * c.annual_income / c.market_value) + 0 AS yield_pct,
       if(k.market_value > 0, 100 * c.market_value::DOUBLE / k.market_value, 0) AS weight_pct
FROM (SELECT household_id, account_type, allocation, sum(market_value)::DECIMAL(18, 2) AS market_value,
             sum(market_value - cost_basis)::DECIMAL(18, 2) AS gain, sum(annual_income) AS annual_income
      FROM build_holdings GROUP BY ALL) c
JOIN portfolio_kpis k USING (household_id)
