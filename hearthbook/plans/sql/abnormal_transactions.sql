WITH bounded AS (
    SELECT *, if(count(*) OVER peers >= 5, greatest(2000, 8 * median(abs(amount)::DECIMAL(24, 3)) OVER peers), 2000)
                  ::DECIMAL(18, 2) AS bound
    FROM tag_transactions WHERE txn_type IN ('Expense', 'Income')
    WINDOW peers AS (PARTITION BY household_id, year, category)
)
SELECT household_id, year, line_no,
       row_number() OVER (PARTITION BY household_id, year ORDER BY abs(amount) DESC, line_no) AS outlier_no,
       txn_date, account, description, category, txn_type, amount, bound,
       '|Amount| exceeds normal range for "' || category || '" (threshold $'
           || format('{:,}', round_even(bound::DOUBLE, 0)::BIGINT) || ')' AS reason
FROM bounded WHERE abs(amount) > bound
