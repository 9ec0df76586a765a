-- Every budget line's cell in every year column; the amount is null where it is no number.
SELECT household_id, txn_type, row_no, year, budget_line,
       try_cast(regexp_extract(coalesce(nullif(trim(cells[column_no], $white_space), ''), '0'), $plain_number)
                AS DECIMAL(18, 2)) AS amount
FROM sheet_rows JOIN sheet_years USING (household_id, txn_type) WHERE is_line
