SELECT *, if(cost_basis > 0, 100 * gain::DOUBLE / cost_basis, NULL) AS gain_pct,
       if(market_value > 0, 100 * annual_income / market_value, NULL) AS yield_pct
FROM (SELECT household_id, sum(market_value)::DECIMAL(18, 2) AS market_value,
             sum(cost_basis)::DECIMAL(18, 2) AS cost_basis,
             sum(market_value - cost_basis)::DECIMAL(18, 2) AS gain, sum(annual_income) AS annual_income
      FROM build_holdings GROUP BY household_id)
