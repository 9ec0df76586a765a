WITH held AS (FROM newest_positions WHERE broker = 'primary')
SELECT i.*,
       CASE WHEN i.household_id NOT IN (SELECT household_id FROM held) THEN 'no_positions'
            WHEN EXISTS (FROM held a WHERE a.household_id = i.household_id AND a.account_key = i.account_key)
            THEN 'symbol_not_held' ELSE 'unknown_account' END AS reason
FROM income_by_account i ANTI JOIN held USING (household_id, account_key, symbol)
