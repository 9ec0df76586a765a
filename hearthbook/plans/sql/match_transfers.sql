WITH moves AS (FROM tag_transactions WHERE in_year AND txn_type = 'Transfer'), matches AS (
    SELECT o.household_id, o.year, o.line_no, i.year AS match_year, i.line_no AS match_line_no,
           (i.txn_date - o.txn_date)::INTEGER AS days_between
    FROM moves o JOIN moves i ON i.household_id = o.household_id AND i.amount = -o.amount
    WHERE o.amount < 0 AND i.account <> o.account AND days_between BETWEEN 0 AND 3
    QUALIFY rank() OVER (PARTITION BY o.household_id, o.year, o.line_no ORDER BY days_between, i.year, i.line_no) = 1
        AND rank() OVER (PARTITION BY i.household_id, i.year, i.line_no ORDER BY days_between, o.year, o.line_no) = 1
)
SELECT household_id, year, line_no, txn_date, amount, match_year, match_line_no, days_between
FROM moves LEFT JOIN matches USING (household_id, year, line_no) WHERE amount < 0
