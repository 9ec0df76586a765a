SELECT *, CASE WHEN symbol IN (SELECT symbol FROM asset_classes) THEN 'no_label'
               WHEN lower(symbol) IN (SELECT lower(symbol) FROM asset_classes) THEN 'other_case'
               ELSE 'not_listed' END AS reason,
       row_number() OVER (ORDER BY market_value DESC, symbol) AS priority
FROM (SELECT symbol, count(DISTINCT household_id) AS households, sum(market_value)::DECIMAL(18, 2) AS market_value
      FROM build_holdings WHERE allocation = 'Other/Unmapped' GROUP BY symbol)
