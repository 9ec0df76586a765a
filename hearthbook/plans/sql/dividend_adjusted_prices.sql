WITH placed AS (
    SELECT symbol, amount,
           (SELECT min(price_date) FROM scan_prices p WHERE p.symbol = d.symbol AND price_date >= ex_date) AS price_date
    FROM dividend_payments d
    WHERE amount > 0 AND ex_date > (SELECT min(price_date) FROM scan_prices p WHERE p.symbol = d.symbol)
), paid AS (
    SELECT symbol, price_date, close, coalesce(sum(amount), 0) AS dividend,
           (SELECT arg_max(e.close, e.price_date) FROM scan_prices e
            WHERE e.symbol = p.symbol AND e.price_date < p.price_date AND e.close > 0) AS previous_close
    FROM scan_prices p LEFT JOIN placed USING (symbol, price_date)
    GROUP BY p.symbol, p.price_date, close
), scaled AS (
    SELECT symbol, price_date, close, dividend,
           coalesce((SELECT product(1 - l.dividend / l.previous_close) FROM paid l
                     WHERE l.symbol = p.symbol AND l.price_date > p.price_date
                       AND l.dividend > 0 AND l.dividend < l.previous_close), 1) AS factor
    FROM paid p
)
SELECT symbol, price_date, close, CAST(dividend AS DECIMAL(18, 6)) AS dividend, factor, close * factor AS adjusted_close
FROM scaled
