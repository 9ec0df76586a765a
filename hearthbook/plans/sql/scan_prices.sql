SELECT symbol, price_date, close FROM merge_price_updates JOIN watched_symbols USING (symbol)
WHERE price_date >= DATE '2002-01-01' AND price_date < DATE '2026-10-01'
