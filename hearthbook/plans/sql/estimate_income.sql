WITH lots AS (
    SELECT *, row_number() OVER (PARTITION BY household_id, broker, account_key, symbol
                                 ORDER BY description, market_value DESC, line_no) AS lot_no
    FROM newest_positions
    WHERE household_id IN (SELECT household_id FROM position_lines WHERE broker = 'primary')
      AND household_id IN (SELECT household_id FROM income_lines)
)
SELECT l.* EXCLUDE (account_key, lot_no),
       CASE WHEN broker = 'primary' THEN if(lot_no = 1, coalesce(i.annual_income, 0), 0)::DOUBLE
            WHEN l.symbol = 'CASH' THEN l.market_value * coalesce(proxy.implied_yield, 0.03)
            ELSE l.market_value * coalesce(y.implied_yield, 0) END + 0 AS annual_income
FROM lots l
LEFT JOIN income_by_account i
       ON i.household_id = l.household_id AND i.account_key = l.account_key AND i.symbol = l.symbol
LEFT JOIN implied_yields y ON y.household_id = l.household_id AND y.symbol = l.symbol
LEFT JOIN implied_yields proxy ON proxy.household_id = l.household_id AND proxy.symbol = 'SWVXX'
