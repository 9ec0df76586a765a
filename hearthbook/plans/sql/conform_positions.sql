WITH kept AS (
    SELECT * REPLACE (if(symbol = 'Cash & Cash Investments', 'CASH', symbol) AS symbol)
    FROM clean_money
    WHERE broker = 'primary' AND account_name IS NOT NULL AND symbol <> 'Positions Total'
    UNION ALL
    SELECT * REPLACE (
        trim(account_name, $white_space) AS account_name,
        if(symbol IS NULL OR trim(symbol, $white_space) IN ('', '**')
           OR regexp_matches(lower(symbol), 'cash|core|vteb|xx'), 'CASH', trim(symbol, $white_space)) AS symbol,
        trim(description, $white_space) AS description)
    FROM clean_money p
    WHERE broker = 'secondary'
      AND NOT regexp_matches(lower(account_name), 'total|notes|\*')
      AND NOT contains(lower(coalesce(symbol, '')), 'pending')
      AND EXISTS (SELECT 1 FROM account_filters f
                  WHERE f.household_id = p.household_id
                    AND contains(lower(trim(p.account_name, $white_space)), lower(f.fragment)))
)
SELECT household_id, broker, exported_at, line_no, account_name, symbol,
       coalesce(description, '') AS description, coalesce(quantity, 0) AS quantity,
       coalesce(market_value, 0) AS market_value, coalesce(cost_basis, market_value, 0) AS cost_basis
FROM kept
