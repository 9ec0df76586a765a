WITH cells AS (
    SELECT household_id, year,
           CASE grouping(txn_type, category) WHEN 0 THEN 'category' WHEN 1 THEN 'type' ELSE 'total' END AS level,
           txn_type, category,
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 1), 0)::DECIMAL(18, 2) AS "jan",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 2), 0)::DECIMAL(18, 2) AS "feb",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 3), 0)::DECIMAL(18, 2) AS "mar",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 4), 0)::DECIMAL(18, 2) AS "apr",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 5), 0)::DECIMAL(18, 2) AS "may",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 6), 0)::DECIMAL(18, 2) AS "jun",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 7), 0)::DECIMAL(18, 2) AS "jul",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 8), 0)::DECIMAL(18, 2) AS "aug",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 9), 0)::DECIMAL(18, 2) AS "sep",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 10), 0)::DECIMAL(18, 2) AS "oct",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 11), 0)::DECIMAL(18, 2) AS "nov",
           coalesce(sum(amount) FILTER (in_year AND month(txn_date) = 12), 0)::DECIMAL(18, 2) AS "dec",
           coalesce(sum(amount) FILTER (in_year), 0)::DECIMAL(18, 2) AS total,
           abs(coalesce(sum(amount), 0)) AS size
    FROM tag_transactions
    GROUP BY household_id, year, ROLLUP (txn_type, category)
)
SELECT household_id, year,
       row_number() OVER (
           PARTITION BY household_id, year
           ORDER BY CASE txn_type WHEN 'Expense' THEN 1 WHEN 'Income' THEN 2 WHEN 'Transfer' THEN 3 ELSE 4 END,
                    txn_type NULLS LAST, level DESC, size DESC, category) AS row_no,
       * EXCLUDE (household_id, year, size)
FROM cells
