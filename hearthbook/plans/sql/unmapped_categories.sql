SELECT *, count(*) OVER this_year AS category_count, (sum(total) OVER this_year)::DECIMAL(18, 2) AS overall_total
FROM (SELECT household_id, year, category, count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
      FROM tag_transactions WHERE txn_type = 'UNMAPPED' GROUP BY ALL)
WINDOW this_year AS (PARTITION BY household_id, year)
