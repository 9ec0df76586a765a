WITH alerts AS (
    SELECT household_id, year, 1 AS part, 'unmapped' AS kind, 'UNMAPPED' AS txn_type, category, txn_count,
           total AS amount
    FROM unmapped_categories
    UNION ALL BY NAME
    SELECT household_id, year, 2 AS part, matched_by AS kind, txn_type, category, total AS amount
    FROM resolve_budget_lines WHERE matched_by IN ('others', 'unplaced')
    UNION ALL BY NAME
    SELECT *, 3 AS part, 'abnormal' AS kind FROM abnormal_transactions
)
SELECT household_id, year,
       row_number() OVER (PARTITION BY household_id, year ORDER BY part, outlier_no, txn_type, category) AS alert_no,
       coalesce(kind, 'none') AS kind, txn_type, category, txn_count, amount, txn_date, account, description, reason
FROM (SELECT DISTINCT household_id, year FROM tag_transactions) LEFT JOIN alerts USING (household_id, year)
