WITH booked AS (
    SELECT *, date_trunc('month', txn_date)::DATE AS month
    FROM tag_transactions WHERE in_year AND txn_type IN ('Expense', 'Income')
), grid AS (
    SELECT household_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM booked GROUP BY household_id
), sides AS (
    SELECT household_id, month, coalesce(sum(amount) FILTER (txn_type = 'Income'), 0)::DECIMAL(18, 2) AS income,
           coalesce(-sum(amount) FILTER (txn_type = 'Expense'), 0)::DECIMAL(18, 2) AS expense
    FROM grid LEFT JOIN booked USING (household_id, month) GROUP BY ALL
)
SELECT *, (income - expense)::DECIMAL(18, 2) AS net, if(income > 0, 100 * net::DOUBLE / income, 0) AS savings_rate,
       if(sum(income) OVER recent > 0, 100 * (sum(net) OVER recent)::DOUBLE / sum(income) OVER recent, 0)
           AS trailing_rate
FROM sides
WINDOW recent AS (PARTITION BY household_id ORDER BY month ROWS 11 PRECEDING)
