SELECT household_id, date_trunc('month', txn_date)::DATE AS month, category, txn_type, count(*) AS txn_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM tag_transactions WHERE in_year GROUP BY ALL
