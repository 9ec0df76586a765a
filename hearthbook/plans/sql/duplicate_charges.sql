SELECT household_id, year, min(line_no) AS first_line_no, txn_date, account, description, amount, count(*) AS copies,
       ((count(*) - 1) * abs(amount))::DECIMAL(18, 2) AS excess
FROM tag_transactions
WHERE in_year AND txn_type = 'Expense' AND amount < 0 AND account IS NOT NULL AND description IS NOT NULL
GROUP BY household_id, year, txn_date, account, description, amount
HAVING copies > 1
