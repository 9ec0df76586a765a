SELECT household_id, txn_type, row_no, budget_line,
       years[1] AS year_1, amounts[1] AS amount_1,
       years[2] AS year_2, amounts[2] AS amount_2,
       years[3] AS year_3, amounts[3] AS amount_3,
       years[4] AS year_4, amounts[4] AS amount_4,
       years[5] AS year_5, amounts[5] AS amount_5
FROM (SELECT household_id, txn_type, row_no, budget_line,
             list(year ORDER BY year DESC) AS years, list(amount ORDER BY year DESC) AS amounts
      FROM read_budget_ledger GROUP BY ALL)
