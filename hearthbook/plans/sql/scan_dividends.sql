SELECT * FROM dividend_payments WHERE symbol IN (SELECT symbol FROM watched_symbols)
