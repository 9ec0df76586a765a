SELECT household_id, year, coalesce(sum(amount) FILTER (txn_type = 'Income'), 0)::DECIMAL(18, 2) AS income,
       coalesce(sum(amount) FILTER (txn_type = 'Expense'), 0)::DECIMAL(18, 2) AS expense,
       (income - expense)::DECIMAL(18, 2) AS net, if(income > 0, 100 * net::DOUBLE / income, 0) AS savings_rate
FROM (FROM read_budget_ledger QUALIFY dense_rank() OVER (PARTITION BY household_id, txn_type ORDER BY year DESC) <= 5)
GROUP BY household_id, year
