SELECT * REPLACE (if(txn_type = 'Expense', -amount, amount) AS amount)
FROM tag_transactions WHERE txn_type IN ('Expense', 'Income')
