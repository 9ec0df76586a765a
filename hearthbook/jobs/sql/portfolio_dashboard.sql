WITH figures AS (
    SELECT 'kpi' AS section, * FROM portfolio_kpis
    UNION ALL BY NAME SELECT if(is_total, 'total', 'allocation') AS section, * FROM allocation_summary
    UNION ALL BY NAME SELECT 'account_type' AS section, * FROM account_type_summary
), rounded AS (
    SELECT *, [format('{:,}', round_even(x::DECIMAL(30, 6)::DOUBLE, 0)::BIGINT)
               FOR x IN [market_value, gain, annual_income]] AS dollars,
              [round_even((x::DECIMAL(30, 6) * 100)::DOUBLE, 0)::BIGINT * 0.01
               FOR x IN [gain_pct, yield_pct, weight_pct]] AS percents
    FROM figures
)
SELECT household_id, section, coalesce(account_type, '') AS account_type, coalesce(allocation, '') AS allocation,
       '$' || dollars[1] AS market_value, if(section = 'kpi' AND gain >= 0, '+$', '$') || dollars[2] AS gain,
       '$' || dollars[3] AS annual_income, if(percents[1] >= 0, '+', '') || percents[1] || '%' AS gain_pct,
       percents[2] || '%' AS yield_pct, percents[3] || '%' AS weight_pct
FROM rounded
