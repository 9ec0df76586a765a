SELECT household_id, market_value, annual_income, expense,
       if(expense > 0, market_value::DOUBLE / expense, NULL) AS years_covered,
       if(expense > 0, 100 * annual_income / expense, NULL) AS income_cover_pct
FROM portfolio_kpis
FULL JOIN (SELECT household_id, sum(amount)::DECIMAL(18, 2) AS expense
           FROM backfill_budget_years WHERE txn_type = 'Expense' AND year = 2025 GROUP BY ALL) USING (household_id)
