SELECT household_id, account_name, translate(lower(trim(account_name, $white_space)), ' _', '') AS account_key
FROM (SELECT household_id, account_name FROM position_lines WHERE broker = 'primary'
      UNION SELECT household_id, account_name FROM income_lines)
WHERE account_name IS NOT NULL
