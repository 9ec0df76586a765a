SELECT household_id, kind, file_id, file_name, modified_at,
       count(*) OVER (PARTITION BY household_id, kind) AS candidates
FROM inbox_files
JOIN (VALUES ('primary', 'All-Accounts-Positions-*-*-*.csv'),
             ('income', 'XXXX*_InvestmentIncome_*-*.CSV'),
             ('secondary', 'Portfolio_Positions*'),
             ('transactions', '*transactions*.csv')) kinds(kind, pattern) ON file_name GLOB pattern
QUALIFY row_number() OVER (PARTITION BY household_id, kind ORDER BY modified_at DESC, file_name, file_id) = 1
