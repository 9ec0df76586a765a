SELECT symbol, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*) AS missing_days,
       gap_end = (SELECT max(price_date) FROM scan_prices) AS still_open
FROM (SELECT *, count(*) FILTER (NOT carried) OVER (PARTITION BY symbol ORDER BY price_date) AS closes_so_far
      FROM daily_returns)
WHERE carried GROUP BY symbol, closes_so_far
