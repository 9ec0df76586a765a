-- The conformed lines of each broker's newest export, with their account's key.
SELECT c.*, translate(lower(trim(account_name, $white_space)), ' _', '') AS account_key
FROM conform_positions c
WHERE exported_at = (SELECT max(exported_at) FROM position_lines p
                     WHERE p.household_id = c.household_id AND p.broker = c.broker)
