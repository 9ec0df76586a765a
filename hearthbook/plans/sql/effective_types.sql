-- The winning entry of each category in the shared list.
SELECT trim(category, $white_space) AS category,
       coalesce(nullif(trim(txn_type, $white_space), ''), 'UNMAPPED') AS txn_type
FROM category_types c
QUALIFY line_no = max(line_no) OVER (PARTITION BY trim(c.category, $white_space))
