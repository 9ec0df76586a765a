SELECT household_id, exported_at, line_no, account_name,
       if(symbol IN ('NO NUMBER', 'NO NUMB'), 'CASH', symbol) AS symbol,
       coalesce(try_cast(regexp_extract(trim(translate(amount, '$,', ''), $white_space), $plain_number)
                         AS DECIMAL(18, 2)), 0) AS amount,
       translate(lower(trim(account_name, $white_space)), ' _', '') AS account_key
FROM income_lines WHERE account_name IS NOT NULL AND symbol IS NOT NULL
