SELECT household_id, year, txn_type, row_no, l.budget_line,
       (if(txn_type = 'Expense', -1, 1) * coalesce(sum(total), 0))::DECIMAL(18, 2) AS amount,
       count(category) AS categories
FROM (SELECT DISTINCT household_id, year FROM tag_transactions)
JOIN budget_lines l USING (household_id)
LEFT JOIN resolve_budget_lines USING (household_id, year, txn_type, row_no)
GROUP BY household_id, year, txn_type, row_no, l.budget_line
