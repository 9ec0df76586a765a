WITH grid AS (
    SELECT symbol, last_day(unnest(generate_series(date_trunc('month', min(price_date)),
                                                   (SELECT max(price_date) FROM scan_prices),
                                                   INTERVAL 1 MONTH))) AS month_end
    FROM scan_prices GROUP BY symbol
)
SELECT g.symbol, month_end, anchor_date,
       last_value(if(p.price_date = anchor_date, p.close, NULL) IGNORE NULLS)
           OVER (PARTITION BY g.symbol ORDER BY month_end) AS close,
       p.close AS own_close
FROM grid g
ASOF JOIN (SELECT DISTINCT price_date AS anchor_date FROM scan_prices) ON month_end >= anchor_date
ASOF JOIN scan_prices p ON p.symbol = g.symbol AND month_end >= p.price_date
