SELECT household_id, broker, account_name, symbol, sale.exported_at AS sold_at, lot.exported_at AS acquired_at,
       (least(lot.shares_after, sale.shares_after) - greatest(lot.shares_before, sale.shares_before))::DECIMAL(24, 6)
           AS quantity,
       quantity::DOUBLE * lot.price AS cost, quantity::DOUBLE * sale.price AS proceeds, proceeds - cost AS gain
FROM inferred_trades lot JOIN inferred_trades sale USING (household_id, broker, account_name, symbol)
WHERE lot.is_purchase AND NOT sale.is_purchase
  AND lot.shares_before < sale.shares_after AND sale.shares_before < lot.shares_after
