SELECT DISTINCT household_id, a.symbol AS symbol_a, b.symbol AS symbol_b
FROM watchlists a JOIN watchlists b USING (household_id) WHERE a.symbol IS NOT NULL AND b.symbol IS NOT NULL
