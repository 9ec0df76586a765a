SELECT *, (dense_rank() OVER (PARTITION BY household_id, txn_type ORDER BY year DESC))::INTEGER AS recency
FROM read_budget_ledger QUALIFY recency <= 5
