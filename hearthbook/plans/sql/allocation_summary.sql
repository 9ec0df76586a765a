SELECT household_id, false AS is_total, allocation, c.market_value, c.gain, c.annual_income,
       if(c.market_value = 0, 0, 100 * c.annual_income / c.market_value) + 0 AS yield_pct,
       if(k.market_value > 0, 100 * c.market_value::DOUBLE / k.market_value, 0) AS weight_pct,
       if(k.annual_income > 0, 100 * c.annual_income / k.annual_income, 0) AS income_pct
FROM (SELECT household_id, allocation, sum(market_value)::DECIMAL(18, 2) AS market_value,
             sum(market_value - cost_basis)::DECIMAL(18, 2) AS gain, sum(annual_income) AS annual_income
      FROM build_holdings GROUP BY ALL) c
JOIN portfolio_kpis k USING (household_id)
UNION ALL
SELECT household_id, true, 'Total Portfolio', market_value, gain, annual_income, coalesce(yield_pct, 0), 100, 100
FROM portfolio_kpis
