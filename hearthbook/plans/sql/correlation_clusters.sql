WITH RECURSIVE reach(symbol, other) AS (
    SELECT symbol, symbol FROM watched_symbols
    UNION
    SELECT symbol, symbol_b FROM reach JOIN return_pair_stats ON symbol_a = other
    WHERE months >= 12 AND correlation >= 0.9
)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
