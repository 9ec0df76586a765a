SELECT household_id, txn_type, column_no, try_cast(heading AS INTEGER) AS year
FROM (SELECT household_id, sheet AS txn_type, generate_subscripts(cells, 1) AS column_no,
             trim(unnest(cells), $white_space) AS heading
      FROM budget_sheets WHERE row_no = 1)
WHERE column_no > 1 AND regexp_full_match(heading, '[0-9]{4}')
