SELECT household_id, year,
       row_number() OVER (PARTITION BY household_id, year ORDER BY txn_date NULLS LAST, line_no) AS register_no,
       line_no, txn_date, account, description, category, txn_type, amount
FROM tag_transactions
