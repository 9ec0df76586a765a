SELECT household_id, h.symbol, account_name, description, quantity, market_value, price_date, close,
       coalesce(quantity * close, market_value::DOUBLE) AS current_value
FROM build_holdings h
LEFT JOIN (SELECT * FROM merge_price_updates WHERE price_date < DATE '2026-10-01' AND close > 0
           QUALIFY price_date = max(price_date) OVER (PARTITION BY symbol)) p
       ON p.symbol = h.symbol AND h.symbol <> 'CASH' AND quantity <> 0
