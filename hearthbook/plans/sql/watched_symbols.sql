SELECT DISTINCT symbol FROM watchlists WHERE symbol IS NOT NULL
