SELECT h.*, coalesce(paid, 0)::DECIMAL(18, 6) AS per_share, quantity::DOUBLE * per_share + 0 AS history_income,
       estimated_income = 0 AND history_income > 0 AS missed
FROM (SELECT household_id, symbol, sum(quantity)::DECIMAL(24, 6) AS quantity, sum(annual_income) AS estimated_income
      FROM build_holdings WHERE symbol <> 'CASH' GROUP BY ALL) h
LEFT JOIN (SELECT symbol, sum(amount) AS paid FROM dividend_payments WHERE year(ex_date) = 2025 GROUP BY symbol)
     USING (symbol)
