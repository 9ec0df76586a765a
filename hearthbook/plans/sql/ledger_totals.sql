SELECT household_id, txn_type, year, sum(amount)::DECIMAL(18, 2) AS amount FROM read_budget_ledger GROUP BY ALL
