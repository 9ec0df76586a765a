SELECT * EXCLUDE (row_no, budget_line) FROM resolve_budget_lines WHERE matched_by IN ('others', 'unplaced')
