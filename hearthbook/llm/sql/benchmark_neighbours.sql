WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), listed AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ) AS terms
    FROM texts
), counted AS MATERIALIZED (
    SELECT is_item, id, text_no, length, term, count(*) AS repeats
    FROM (SELECT is_item, id, text_no, len(terms) AS length, unnest(terms) AS term FROM listed) GROUP BY ALL
), postings AS (
    SELECT *, count(DISTINCT text_no) OVER () AS n_documents, (sum(repeats) OVER ())::BIGINT AS n_terms,
           count(*) OVER (PARTITION BY term) AS holders
    FROM counted WHERE NOT is_item
), scored AS (
    SELECT item.id AS item_id, item.text_no AS item_no, p.id AS doc_id, p.text_no, sum(
        item.repeats * floor(1000 * ln((2 * n_documents + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * p.repeats // (1000 * p.repeats + 12 * (75 + 25 * p.length * n_documents // n_terms)))
    )::BIGINT AS score
    FROM counted item JOIN postings p USING (term) WHERE item.is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
