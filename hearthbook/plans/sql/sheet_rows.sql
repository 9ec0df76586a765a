-- The labelled rows below the header of the two budget sheets, and where they stand to the first total row.
SELECT household_id, sheet AS txn_type, row_no, cells, trim(cells[1], $white_space) AS budget_line,
       min(row_no) FILTER (lower(budget_line) = 'total') OVER (PARTITION BY household_id, sheet) AS total_row,
       coalesce(row_no < total_row, true) AS is_line
FROM budget_sheets WHERE sheet IN ('Expense', 'Income') AND row_no > 1 AND budget_line <> ''
