WITH findings AS (
    SELECT s.household_id, s.txn_type, count(*) FILTER (is_line) AS line_count,
           (SELECT count(*) FROM sheet_years y WHERE y.household_id = s.household_id AND y.txn_type = s.txn_type)
               AS year_count,
           count(total_row) > 0 AS has_total, count(*) FILTER (is_line AND budget_line = 'Others') > 0 AS has_others,
           line_count - count(DISTINCT lower(budget_line)) FILTER (is_line) AS repeated_labels,
           count(*) FILTER (row_no > total_row) AS lines_below_total
    FROM sheet_status s LEFT JOIN sheet_rows USING (household_id, txn_type)
    WHERE status = 'ok' GROUP BY s.household_id, s.txn_type
)
SELECT * FROM sheet_status LEFT JOIN findings USING (household_id, txn_type)
