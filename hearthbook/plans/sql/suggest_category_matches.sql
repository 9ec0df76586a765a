-- DuckDB's edit distance counts bytes, so the characters of each pair are first mapped to one-byte ones.
WITH spellings AS (
    SELECT category, count(*) AS txn_count, count(DISTINCT household_id) AS households
    FROM tag_transactions WHERE txn_type = 'UNMAPPED' AND category NOT IN ('nan', '') GROUP BY category
), near AS (
    SELECT s.category, t.category AS suggestion, t.txn_type AS suggested_type,
           array_to_string(list_distinct(string_split(lower(s.category) || lower(t.category), '')), '') AS used,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS narrow,
           levenshtein(translate(lower(s.category), used, narrow), translate(lower(t.category), used, narrow))::INTEGER
               AS distance
    FROM spellings s JOIN effective_types t ON abs(length(s.category) - length(t.category)) <= 2
    WHERE t.category <> '' AND t.txn_type <> 'UNMAPPED' AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY s.category ORDER BY distance, suggestion) = 1
)
SELECT category, txn_count, households, suggestion, suggested_type, distance
FROM spellings LEFT JOIN near USING (category)
