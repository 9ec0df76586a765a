SELECT household_id, symbol, description,
       CASE WHEN symbol = 'CASH' THEN 'Bond'
            WHEN label NOT IN ('', 'Nan') THEN label ELSE 'Other/Unmapped' END AS allocation,
       account_name,
       CASE WHEN lower(account_name) LIKE '%ira%' THEN 'IRA'
            WHEN lower(account_name) LIKE '%roth%' THEN 'Roth'
            WHEN lower(account_name) LIKE '%pension%' THEN 'IRA' ELSE 'Investment' END AS account_type,
       sum(quantity)::DECIMAL(24, 6) AS quantity, sum(market_value)::DECIMAL(18, 2) AS market_value,
       sum(cost_basis)::DECIMAL(18, 2) AS cost_basis, sum(annual_income) AS annual_income
FROM estimate_income LEFT JOIN asset_classes USING (symbol)
GROUP BY ALL
