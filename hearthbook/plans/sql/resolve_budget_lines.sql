WITH totals AS (
    SELECT household_id, year, txn_type, category, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
    FROM tag_transactions WHERE in_year GROUP BY ALL
), aliases AS (
    SELECT household_id, trim(category, $white_space) AS category, trim(budget_line, $white_space) AS target
    FROM budget_aliases a
    QUALIFY line_no = max(line_no) OVER (PARTITION BY household_id, trim(a.category, $white_space))
), best AS (
    SELECT *, CASE WHEN lower(budget_line) = lower(target) THEN 1 WHEN lower(budget_line) = lower(category) THEN 2
                   WHEN budget_line = 'Others' THEN 3 ELSE 4 END AS way
    FROM totals JOIN budget_lines USING (household_id, txn_type) LEFT JOIN aliases USING (household_id, category)
    QUALIFY row_number() OVER (PARTITION BY household_id, year, txn_type, category ORDER BY way, row_no) = 1
)
SELECT household_id, year, txn_type, category, total, ['alias', 'name', 'others', 'unplaced'][way] AS matched_by,
       if(way < 4, row_no, NULL) AS row_no, if(way < 4, budget_line, NULL) AS budget_line
FROM best
