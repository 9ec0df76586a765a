SELECT household_id, category, cutoff,
       coalesce(-sum(amount) FILTER (year = year(cutoff)), 0)::DECIMAL(18, 2) AS current_spend,
       coalesce(-sum(amount) FILTER (year < year(cutoff)), 0)::DECIMAL(18, 2) AS prior_spend,
       (current_spend - prior_spend)::DECIMAL(18, 2) AS difference,
       if(prior_spend > 0, 100 * difference::DOUBLE / prior_spend, NULL) AS change_pct
FROM (SELECT *, max(txn_date) OVER (PARTITION BY household_id) AS cutoff FROM tag_transactions WHERE in_year)
WHERE txn_type = 'Expense' AND year >= year(cutoff) - 1 AND strftime(txn_date, '%m%d') <= strftime(cutoff, '%m%d')
GROUP BY household_id, category, cutoff
