SELECT household_id, txn_type, row_no, budget_line
FROM sheet_rows JOIN sheet_status USING (household_id, txn_type) WHERE is_line AND status = 'ok'
