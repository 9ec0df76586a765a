SELECT *, count(*) OVER alike AS peers, median(spend::DOUBLE) OVER alike AS peer_median,
       100 * percent_rank() OVER (alike ORDER BY spend) AS spend_percentile
FROM (SELECT household_id, year, category, coalesce(-sum(amount), 0)::DECIMAL(18, 2) AS spend
      FROM tag_transactions WHERE in_year AND txn_type = 'Expense' GROUP BY ALL)
WINDOW alike AS (PARTITION BY year, category)
