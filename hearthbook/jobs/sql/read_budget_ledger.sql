SELECT c.* FROM sheet_cells c JOIN sheet_status USING (household_id, txn_type) WHERE status = 'ok'
