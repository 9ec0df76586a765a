SELECT DISTINCT household_id, txn_date, account, description, amount
FROM typed_lines WHERE txn_date IS NOT NULL AND txn_type IN ('Expense', 'Income') AND abs(amount) > 2000
