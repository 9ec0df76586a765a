SELECT household_id, allocation, market_value, annual_income, weight_pct, income_pct
FROM allocation_summary WHERE NOT is_total
