SELECT household_id, year, unnest(['Income', 'Expense', 'Net']) AS type, unnest([income, expense, net]) AS amount
FROM cash_flow
