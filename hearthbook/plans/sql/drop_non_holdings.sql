SELECT * FROM position_lines
WHERE account_name IS NOT NULL
  AND (broker = 'primary' AND symbol <> 'Positions Total'
       OR broker = 'secondary' AND NOT regexp_matches(lower(account_name), 'total|notes|\*')
                               AND NOT contains(lower(coalesce(symbol, '')), 'pending'))
