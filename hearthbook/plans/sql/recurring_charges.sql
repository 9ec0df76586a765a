WITH days AS (
    SELECT household_id, trim(regexp_replace(lower(description), '\PL+', ' ', 'g')) AS payee, txn_date,
           sum(abs(amount)) AS spend
    FROM tag_transactions WHERE in_year AND txn_type = 'Expense' AND amount < 0 AND payee <> '' GROUP BY ALL
)
SELECT household_id, payee, count(*) AS charge_days, min(txn_date) AS first_date, max(txn_date) AS last_date,
       sum(spend)::DECIMAL(18, 2) AS total_spend, arg_max(spend, txn_date)::DECIMAL(18, 2) AS last_spend
FROM (SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY household_id, payee ORDER BY txn_date) AS gap FROM days)
GROUP BY household_id, payee
HAVING charge_days >= 4 AND 5 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 4 * count(gap)
