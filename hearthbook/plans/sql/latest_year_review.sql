SELECT * FROM updated_cash_flow QUALIFY year = max(year) OVER (PARTITION BY household_id)
