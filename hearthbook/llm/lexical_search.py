"""BM25 top-k document retrieval, using integer arithmetic so that scores do not depend on summation order.

The index has one row per document shard, holding the shard's vocabulary and its `k2_treap`. It is built without a
shuffle and is never shuffled. Queries are broadcast in blocks, and only each shard's top hits are passed downstream.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.llm.batches import slice_by_weight, batch_by_weight, map_text_batches
from hearthbook.llm.k2_treap import K2Treap, build_levels, grid_height
from hearthbook.llm.tables import select_document_texts, coalesce_to_empty
from hearthbook.llm.words import (
    PUNCTUATION_TRANSLATION,
    count_words,
    expand_offsets,
    split_words,
)
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.scratch import materialize, tidy_scratch

# Approximate text size of a document shard and of a query block. Neither affects the result.
SHARD_BYTES = 12 << 20
BLOCK_BYTES = 1 << 20
# Number of query blocks broadcast per pass over the index.
BLOCKS_PER_PASS = 4

_DOCUMENT_OVERHEAD_BYTES = 512
_QUERY_OVERHEAD_BYTES = 64
_INDEX_SCHEMA = (
    "n_documents bigint, doc_ids array<bigint>, terms string, frequencies binary, impacts array<int>, "
    "levels array<struct<quarters: binary, rows: binary, columns: binary, drops: binary>>"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"Out of range: {self}")

    def impacts(
        self,
        term_freqs: np.ndarray,
        lengths: np.ndarray,
        n_documents: int,
        n_terms: int,
    ) -> np.ndarray:
        """Return the BM25 impact scores, in millionths, for the given term frequencies and document lengths."""
        length_norm = (
            100 - self.b_percent + self.b_percent * lengths * n_documents // n_terms
        )
        return (
            1_000_000_000
            * term_freqs
            // (1_000 * term_freqs + self.k1_tenths * length_norm)
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Yield shards of documents, each sorted by ascending id, skipping documents with no terms."""

    def estimate_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _DOCUMENT_OVERHEAD_BYTES
        )

    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_weight(estimate_bytes(batch), shard_bytes // 16 + 1)
    )
    indexable = (
        chunk.filter(count_words(chunk["text"], PUNCTUATION_TRANSLATION) > 0)
        for chunk in chunks
    )
    for shard_chunks in batch_by_weight(
        filter(len, indexable), lambda chunk: estimate_bytes(chunk).sum(), shard_bytes
    ):
        yield pa.Table.from_batches(shard_chunks).sort_by("doc_id")


def _build_index_row(
    shard: pa.Table, params: Bm25Params, n_documents: int, n_terms: int
) -> dict:
    words = split_words(shard["text"].combine_chunks(), PUNCTUATION_TRANSLATION)
    doc_indices, _ = expand_offsets(words.offsets)
    postings, term_freqs = np.unique(doc_indices << 32 | words.ids, return_counts=True)
    columns = (postings >> 32).astype(np.int32)
    term_ids = postings.astype(np.int32)
    impacts = params.impacts(
        term_freqs, np.diff(words.offsets)[columns], n_documents, n_terms
    )
    is_used = np.bincount(impacts) > 0
    impact_ranks = (np.cumsum(is_used, dtype=np.int32) - 1)[impacts]

    # Sorting rows by document frequency clusters the rare terms, which leaves most of their grid cells empty.
    doc_freqs = np.bincount(term_ids)
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    rows = np.argsort(by_frequency).astype(np.int32)[term_ids]
    return {
        "n_documents": shard.num_rows,
        "doc_ids": shard["doc_id"].to_pylist(),
        "terms": " ".join(
            words.vocabulary.take(by_frequency).to_numpy(zero_copy_only=False)
        ),
        "frequencies": doc_freqs[by_frequency].astype("<u4").tobytes(),
        "impacts": np.flatnonzero(is_used).tolist(),
        "levels": build_levels(
            rows, columns, impact_ranks, grid_height(len(doc_freqs), shard.num_rows)
        ),
    }


def index_documents(
    documents: DataFrame, params: Bm25Params = Bm25Params()
) -> DataFrame:
    """Index every term of the documents (doc_id, text) for `search`. The index can be saved as a regular table.

    Each row is a separate document, even if its id is null or duplicated. Texts that are null or have no terms are
    excluded from the index and from corpus statistics. Long texts are never truncated; the shard grows to fit them.
    Other columns are ignored, and empty input produces an empty index.
    """
    texts = select_document_texts(documents)
    spark_schema = StructType.fromDDL(_INDEX_SCHEMA)
    shard_bytes = SHARD_BYTES
    lengths = map_text_batches(
        texts.select("text"),
        lambda batch: [count_words(batch, PUNCTUATION_TRANSLATION)],
        "length bigint",
    )
    n_documents, n_terms = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    arrow_schema = to_arrow_schema(spark_schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield pa.RecordBatch.from_pylist(
                [_build_index_row(shard, params, n_documents, n_terms)], arrow_schema
            )

    return materialize(texts.mapInArrow(index_partition, spark_schema))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize the queries and count their terms, returning (block, item_no, term, repeats)."""

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        return [
            pa.ListArray.from_arrays(
                words.offsets, words.vocabulary.take(words.ids).cast(pa.string())
            )
        ]

    tokenized = map_text_batches(
        queries.select("block", "item_no", "text"), tokenize, "terms array<string>"
    )
    terms = tokenized.select("block", "item_no", explode("terms").alias("term"))
    return terms.groupBy(*terms.columns).agg(count("*").alias("repeats"))


def _iter_shard_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Scalar], np.ndarray]]:
    """Yield each (shard, query block) pair with the shard's row index for each term in `asked`, or -1 if absent."""
    for batch in batches:
        for i in range(batch.num_rows):
            pair = {name: batch[name][i] for name in batch.schema.names}
            vocabulary = pc.split_pattern(pair["terms"], " ").values
            query_terms = pair["asked"].values.field("term").dictionary_encode()
            codes = (
                pc.index_in(vocabulary, query_terms.dictionary).fill_null(-1).to_numpy()
            )
            rows = np.full(len(query_terms.dictionary), -1, np.int32)
            rows[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
            yield pair, rows[query_terms.indices.to_numpy()]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pair, rows in _iter_shard_block_pairs(batches):
        terms = pair["asked"].values.field("term").filter(rows >= 0)
        doc_freqs = np.frombuffer(pair["frequencies"].as_buffer(), "<u4")[
            rows[rows >= 0]
        ].astype(np.int64)
        yield pa.record_batch(
            {
                "block": pa.repeat(pair["block"], len(terms)),
                "term": terms,
                "holders": doc_freqs,
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top hits per query, pruning with the scores from earlier shards in the same task."""
    top_scores: dict[int, np.ndarray] = {}
    for pair, rows in _iter_shard_block_pairs(batches):
        doc_ids, query_terms = pair["doc_ids"].values, pair["asked"].values.filter(
            rows >= 0
        )
        height = grid_height(pair["frequencies"].as_buffer().size // 4, len(doc_ids))
        treap = K2Treap(
            pair["levels"].as_py(), height, pair["impacts"].values.to_numpy()
        )
        query_ids, starts = np.unique(
            query_terms.field("item_no").to_numpy(), return_index=True
        )
        by_query = [
            np.split(values, starts[1:])
            for values in (rows[rows >= 0], query_terms.field("weight").to_numpy())
        ]
        hits = []
        for query_id, query_rows, weights in zip(query_ids.tolist(), *by_query):
            prev_scores = top_scores.get(query_id, np.zeros(0, np.int64))
            columns, scores = treap.best_columns(
                query_rows, weights, k, prev_scores[0] if len(prev_scores) == k else 1
            )
            top_scores[query_id] = np.sort(np.concatenate([prev_scores, scores]))[-k:]
            hits.append((np.full(len(columns), query_id), columns, scores))
        if hits:
            hit_query_ids, columns, scores = map(np.concatenate, zip(*hits))
            yield pa.record_batch(
                {
                    "item_no": hit_query_ids,
                    "doc_id": doc_ids.take(columns),
                    "score": scores,
                }
            )


def _join_query_blocks(shards: DataFrame, terms: DataFrame, blocks: range) -> DataFrame:
    """Pair every shard with every query block, collecting the block's `terms` rows into the sorted array `asked`."""
    query_terms = sort_array(collect_list(struct(*terms.drop("block").columns))).alias(
        "asked"
    )
    replicated = shards.withColumn(
        "block", explode(lit(list(blocks)).cast("array<bigint>"))
    )
    return replicated.join(broadcast(terms.groupBy("block").agg(query_terms)), "block")


def _select_top_k(hits: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("item_no", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def _search_blocks(
    index: DataFrame, n_documents: int, terms: DataFrame, blocks: range, k: int
) -> DataFrame:
    """Return the top `k` hits (item_no, doc_id, score, rank) for each query in the given blocks."""
    terms = terms.where(col("block").isin(*blocks))
    vocabularies = _join_query_blocks(
        index.select("terms", "frequencies"),
        terms.select("block", "term").distinct(),
        blocks,
    )
    doc_freqs = vocabularies.mapInArrow(
        _count_document_frequencies, "block bigint, term string, holders bigint"
    )
    idf = floor(
        1_000 * log(lit(2.0 * n_documents + 2) / (2 * F.sum("holders") + 1))
    ).alias("rarity")
    weighted = terms.join(
        doc_freqs.groupBy("block", "term").agg(idf).where(col("rarity") > 0),
        ["block", "term"],
    )
    weight = (col("repeats") * col("rarity")).alias("weight")
    pairs = _join_query_blocks(
        index, materialize(weighted.select("block", "item_no", "term", weight)), blocks
    )
    hits = pairs.mapInArrow(
        partial(_search_shards, k=k), "item_no bigint, doc_id bigint, score bigint"
    )
    # Select the top k in two stages so that no single task receives a query's hits from every shard.
    return materialize(
        _select_top_k(
            _select_top_k(
                hits.withColumn("lane", spark_partition_id() % 256), k, col("lane")
            ),
            k,
        )
    )


@tidy_scratch
def search(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` indexed documents for each query (item_id, text).

    The score is the sum over the query's terms, including repeats, of the term's impact in the document times its
    corpus-wide IDF in thousandths. Only positive scores are returned. Ties are broken by ascending id, nulls last.

    Each row is a separate query, even if its id is null or duplicated, and long queries are never truncated. A query
    that is null or shares no term with any document has no hits. Other columns are ignored. The result is empty if
    the index or the query table is empty.
    """
    if k < 1:
        raise ValueError(f"Ask for at least one document, not {k}.")
    query_id = monotonically_increasing_id().alias("item_no")
    numbered_queries = materialize(
        queries.select(query_id, "item_id", coalesce_to_empty("text").alias("text"))
    )
    total_bytes = (
        numbered_queries.agg(
            F.sum(octet_length("text").cast("bigint") + _QUERY_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    blocks = range(total_bytes // BLOCK_BYTES + 1)
    terms = materialize(
        _extract_query_terms(
            numbered_queries.withColumn(
                "block", pmod(xxhash64("item_no"), lit(len(blocks)))
            )
        )
    )
    n_documents = index.agg(F.sum("n_documents")).first()[0] or 0
    passes = [
        blocks[start : start + BLOCKS_PER_PASS] for start in blocks[::BLOCKS_PER_PASS]
    ]
    hits = union_by_name(
        *[
            _search_blocks(index, n_documents, terms, pass_blocks, k)
            for pass_blocks in passes
        ]
    )
    return hits.join(numbered_queries, "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )
