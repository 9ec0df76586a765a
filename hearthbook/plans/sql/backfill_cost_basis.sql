SELECT c.* FROM conform_positions c JOIN clean_money m USING (household_id, broker, exported_at, line_no)
WHERE m.cost_basis IS NULL
