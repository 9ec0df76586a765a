SELECT household_id, file_name, exported_at, line_no, txn_date, written IS NOT NULL AND txn_date IS NULL AS bad_date,
       year(txn_date)::INTEGER AS line_year, date_trunc('month', txn_date)::DATE AS month_start,
       last_day(txn_date) AS month_end,
       try_cast(regexp_extract(file_name, '(\d{4})-\d\d-\d\d_thru_\d{4}-\d\d-\d\d', 1) AS INTEGER) AS named_year
FROM typed_lines
