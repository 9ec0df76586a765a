SELECT p.* FROM position_lines p
SEMI JOIN account_filters f
       ON f.household_id = p.household_id AND contains(lower(trim(account_name, $white_space)), lower(fragment))
WHERE broker = 'secondary'
