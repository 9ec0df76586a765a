SELECT household_id, txn_type, row_no, year, r.budget_line,
       CASE WHEN l.amount IS NULL THEN 'added' WHEN r.amount = 0 THEN 'zeroed' ELSE 'changed' END AS status,
       l.amount AS old_amount, r.amount AS new_amount,
       (r.amount - coalesce(l.amount, 0))::DECIMAL(18, 2) AS difference
FROM budget_rollup r LEFT JOIN read_budget_ledger l USING (household_id, txn_type, row_no, year)
WHERE r.amount IS DISTINCT FROM l.amount
