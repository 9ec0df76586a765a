-- The lines of all exports with their day, cleaned category and type.
WITH cleaned AS (
    SELECT * REPLACE (coalesce(trim(category, $white_space), 'nan') AS category),
           trim(txn_date, $white_space) AS written
    FROM bank_transactions
)
SELECT household_id, file_name, exported_at, line_no, written,
       CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE END AS txn_date,
       account, description, category, coalesce(txn_type, 'UNMAPPED') AS txn_type, amount
FROM cleaned LEFT JOIN effective_types USING (category)
