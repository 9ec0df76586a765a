SELECT household_id, year, line_no, txn_date, coalesce(year(txn_date) = year, false) AS in_year,
       account, description, category, txn_type, amount
FROM typed_lines
JOIN (SELECT * FROM infer_target_year WHERE usable
      QUALIFY row_number() OVER (PARTITION BY household_id, year ORDER BY exported_at DESC, file_name) = 1)
     USING (household_id, file_name, exported_at)
