SELECT *, false AS updated FROM read_budget_ledger ANTI JOIN budget_rollup USING (household_id, txn_type, year)
UNION ALL
SELECT household_id, txn_type, row_no, year, budget_line, amount, true FROM budget_rollup
