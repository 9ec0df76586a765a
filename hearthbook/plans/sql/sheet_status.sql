SELECT household_id, txn_type,
       CASE WHEN (household_id, txn_type) NOT IN (SELECT (household_id, sheet) FROM budget_sheets) THEN 'missing'
            WHEN (household_id, txn_type) NOT IN (SELECT (household_id, sheet) FROM budget_sheets WHERE row_no = 1)
            THEN 'no_header'
            WHEN (household_id, txn_type) IN (SELECT (household_id, txn_type) FROM sheet_years
                                              GROUP BY household_id, txn_type, year HAVING count(*) > 1)
            THEN 'repeated_year'
            WHEN (household_id, txn_type) IN (SELECT (household_id, txn_type) FROM sheet_cells WHERE amount IS NULL)
            THEN 'bad_amount' ELSE 'ok' END AS status
FROM (SELECT DISTINCT household_id, unnest(['Expense', 'Income']) AS txn_type FROM budget_sheets)
