SELECT household_id, account_key, symbol, count(*) AS payments, sum(amount)::DECIMAL(18, 2) AS annual_income
FROM clean_income_amounts c
WHERE exported_at = (SELECT max(exported_at) FROM income_lines i WHERE i.household_id = c.household_id)
GROUP BY ALL
