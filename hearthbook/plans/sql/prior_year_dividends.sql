SELECT symbol, count(amount) AS payments, coalesce(sum(amount), 0)::DECIMAL(18, 6) AS amount
FROM watched_symbols LEFT JOIN (FROM dividend_payments WHERE year(ex_date) = 2025) USING (symbol) GROUP BY symbol
