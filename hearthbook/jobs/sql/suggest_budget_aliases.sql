WITH cases AS (
    SELECT DISTINCT household_id, txn_type, category, budget_line,
           CASE WHEN matched_by <> 'alias' THEN 'suggest'
                WHEN household_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
    FROM resolve_budget_lines WHERE matched_by <> 'name'
), on_sheet AS (
    SELECT household_id, txn_type, lower(budget_line) AS label, arg_min(budget_line, row_no) AS suggested_line
    FROM budget_lines GROUP BY ALL
), counted AS (
    SELECT *, count(*) FILTER (split = 'train' AND lower(budget_line) = label) OVER same_rule AS support,
           count(*) FILTER (split = 'train') OVER same_rule AS chances
    FROM cases JOIN on_sheet USING (household_id, txn_type)
    WINDOW same_rule AS (PARTITION BY txn_type, category, label)
), surest AS (
    SELECT household_id, txn_type, category, suggested_line, support, confidence
    FROM (SELECT *, support / chances AS confidence, 1.96 * 1.96 / chances AS slack FROM counted WHERE support > 0)
    WHERE confidence >= 0.25
    QUALIFY row_number() OVER (
        PARTITION BY household_id, txn_type, category
        ORDER BY (confidence + slack / 2 - sqrt(slack * (confidence * (1 - confidence) + slack / 4)))
                 / (1 + slack) DESC, label
    ) = 1
)
SELECT * FROM cases LEFT JOIN surest USING (household_id, txn_type, category)
