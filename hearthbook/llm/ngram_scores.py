"""Score documents with a stupid-backoff language model (Brants et al., 2007) built from a whole corpus's n-gram counts.

The model is a table of (gram, count), partitioned into shards by n-gram hash. Documents are exploded into
n-grams, which are joined to the table shard by shard, and the scores are summed per document.

A corpus has several n-grams per word, so they are packed into arrays for the shuffle. Documents are grouped into
blocks, and one row holds a block's distinct n-grams for one shard. Even a very frequent n-gram is therefore sent to
its shard only once per block. Shards are processed in a few passes, and each pass releases its shuffle
files and its part of the table before the next begins.

The numbers of blocks and shards both grow with the corpus, but no block is split into more than about `FAN_OUT` rows.
With more shards than that, rows are first partitioned by wider hash ranges, merged across blocks and split into
narrower ranges; the counts are propagated back through the same levels. This keeps rows large, and their number
linear rather than quadratic in the corpus size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from hearthbook.llm.batches import (
    SLICE_BYTES,
    slice_by_weight,
    to_list_array,
    lengths_to_offsets,
)
from hearthbook.llm.tables import select_document_texts
from hearthbook.llm.words import (
    WHITESPACE_TRANSLATION,
    ngram_hashes,
    expand_offsets,
    mark_run_starts,
    split_words,
)
from hearthbook.session import changed_settings
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.scratch import materialize, tidy_scratch

# Target n-grams per shard. The shard count scales with the corpus so that a task never holds many more than this.
SHARD_NGRAMS = 1 << 20
FAN_OUT = 256

_HASH_RANGE = 1 << 63
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, words binary, vocabulary binary"
)
_NGRAM_SCHEMA = "shard bigint, block bigint, grams array<bigint>"
_JOINED_SCHEMA = "shard bigint, block bigint, counts array<bigint>"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backed_off bigint, log_score double"


@dataclass(frozen=True)
class BackoffConfig:
    """The model's n-gram `order` and the penalty `factor` applied at each backoff to a shorter n-gram.

    `passes` does not affect results: more passes lower peak disk usage but read the encoded texts more often.
    """

    order: int = 3
    factor: float = 0.4
    passes: int = 4

    def __post_init__(self) -> None:
        if min(self.order, self.passes) < 1 or not 0 < self.factor <= 1:
            raise ValueError(f"Out of range: {self}")


class _MergeLevel(NamedTuple):
    """One level of the multi-level shuffle: blocks are merged into `n_blocks` and split into hash ranges of `width`."""

    n_blocks: int
    width: int


def _store(df: DataFrame) -> DataFrame:
    """Materialize `df` and release its shuffle files immediately instead of waiting for garbage collection."""
    with changed_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def _encode_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the documents as numbered blocks, encoded against per-block hashed vocabularies, and the word count."""
    block_bytes = SLICE_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                doc_ids, texts = batch[row_slice].columns
                words = split_words(texts, WHITESPACE_TRANSLATION)
                block_offsets = lengths_to_offsets([len(texts)])
                block = {
                    "doc_ids": to_list_array(block_offsets, doc_ids),
                    "lengths": to_list_array(block_offsets, np.diff(words.offsets)),
                    "words": [zstandard.compress(words.ids.tobytes())],
                    "vocabulary": [words.vocabulary_hashes().tobytes()],
                }
                yield pa.record_batch(block)

    encoded = select_document_texts(documents).mapInArrow(encode, _BLOCK_SCHEMA)
    blocks = materialize(encoded.withColumn("block", monotonically_increasing_id()))
    return (
        blocks,
        blocks.select(F.explode("lengths").alias("words"))
        .agg(F.sum("words"))
        .first()[0]
        or 0,
    )


def _sort_ngram_hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the hashes in ascending order and return them with their original indices.

    `sort` is several times faster than `argsort`, so each index is packed into the low bits of its hash. Only hashes
    that differ solely in those bits can end up out of order, and a stable sort is fast on nearly sorted input.
    """
    index_mask = (1 << len(grams).bit_length()) - 1
    indices = grams & ~index_mask
    indices |= np.arange(len(grams))
    indices.sort()
    indices &= index_mask
    sorted_grams = grams.take(indices)
    if (sorted_grams[1:] < sorted_grams[:-1]).any():
        permutation = np.argsort(sorted_grams, kind="stable")
        return sorted_grams.take(permutation), indices.take(permutation)
    return sorted_grams, indices


def _hash_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, yield a mask of a one-row block's words that end an n-gram, and the 63-bit hashes."""
    word_ids = np.frombuffer(zstandard.decompress(block["words"][0].as_py()), np.int32)
    word_hashes = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64).take(
        word_ids
    )
    lengths = block["lengths"][0].values.to_numpy()
    positions = np.arange(len(word_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    for context_length, hashes in enumerate(
        ngram_hashes(word_hashes, positions, order)
    ):
        is_complete = positions >= context_length
        yield is_complete, (hashes[is_complete] >> np.uint64(1)).view(np.int64)


def _split_by_shard(
    block: pa.Scalar, grams: np.ndarray, counts: np.ndarray, width: int
) -> dict:
    shard_ids, sizes = np.unique(grams.view(np.uint64) // width, return_counts=True)
    return {
        "shard": shard_ids.astype(np.int64),
        "block": pa.repeat(block, len(shard_ids)),
        "grams": to_list_array(lengths_to_offsets(sizes), grams),
        "counts": to_list_array(lengths_to_offsets(sizes), counts),
    }


def _explode_ngrams(
    blocks: DataFrame, order: int, hash_range: range, width: int
) -> DataFrame:
    """Return (shard, block, grams, counts): each block's sorted distinct n-grams in `hash_range`, with their counts."""
    min_hash = hash_range.start
    max_hash = min(hash_range.stop, _HASH_RANGE) - 1

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            ngrams = _hash_block_ngrams(block, order)
            in_range = [
                grams.compress((grams >= min_hash) & (grams <= max_hash))
                for _, grams in ngrams
            ]
            grams, counts = np.unique(np.concatenate(in_range), return_counts=True)
            yield pa.record_batch(
                _split_by_shard(
                    block["block"][0], grams, counts.astype(np.int32), width
                )
            )

    return blocks.drop("doc_ids").mapInArrow(
        explode, f"{_NGRAM_SCHEMA}, counts array<int>"
    )


def _group_by_merged_block(exploded: DataFrame, level: _MergeLevel) -> GroupedData:
    return exploded.withColumn(
        "merged", pmod(xxhash64("block"), lit(level.n_blocks))
    ).groupBy("shard", "merged")


def _merge_blocks(exploded: DataFrame, level: _MergeLevel) -> DataFrame:
    """Regroup the n-grams into the next level's fewer blocks and narrower shards, summing their counts."""

    def merge(group: pa.Table) -> pa.Table:
        grams, inverse = np.unique(
            pc.list_flatten(group["grams"]).to_numpy(), return_inverse=True
        )
        counts = np.zeros(len(grams), np.int64)
        np.add.at(
            counts,
            inverse,
            pc.list_flatten(group["counts"]).to_numpy().astype(np.int64),
        )
        return pa.table(_split_by_shard(group["merged"][0], grams, counts, level.width))

    return _group_by_merged_block(exploded, level).applyInArrow(
        merge, f"{_NGRAM_SCHEMA}, counts array<bigint>"
    )


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Aggregate all blocks into (shard, gram, count), keeping n-grams that occur at least `min_count` times."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        grams, indices = _sort_ngram_hashes(pc.list_flatten(shard["grams"]).to_numpy())
        starts = np.flatnonzero(mark_run_starts(grams))
        totals = np.add.reduceat(
            pc.list_flatten(shard["counts"]).to_numpy().take(indices),
            starts,
            dtype=np.int64,
        )
        frequent = np.flatnonzero(totals >= min_count)
        shard_ids = pa.repeat(shard["shard"][0], len(frequent))
        return pa.table(
            {
                "shard": shard_ids,
                "gram": grams[starts[frequent]],
                "count": totals[frequent],
            }
        )

    return exploded.groupBy("shard").applyInArrow(
        sum_counts, "shard bigint, gram bigint, count bigint"
    )


def _attach_counts(queries: pa.Table, counts: pa.ChunkedArray) -> pa.Table:
    offsets = lengths_to_offsets(pc.list_value_length(queries["grams"]).to_numpy())
    return queries.select(["shard", "block"]).append_column(
        "counts", to_list_array(offsets, counts.combine_chunks())
    )


def _join_counts(
    exploded: DataFrame, count_table: DataFrame, levels: Sequence[_MergeLevel]
) -> DataFrame:
    """Left join the exploded n-grams to the count table, returning (shard, block, counts) with 0 where unmatched."""

    def join_shard(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        match_indices = pc.index_in(
            pc.list_flatten(queries["grams"]), lookup["gram"].combine_chunks()
        )
        return _attach_counts(queries, lookup["count"].take(match_indices).fill_null(0))

    def propagate_counts(queries: pa.Table, results: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            pc.list_flatten(queries["grams"]).to_numpy(), return_inverse=True
        )
        return _attach_counts(
            queries, pc.list_flatten(results.sort_by("shard")["counts"]).take(inverse)
        )

    if not levels:
        by_shard = (
            exploded.drop("counts")
            .groupBy("shard")
            .cogroup(count_table.groupBy("shard"))
        )
        return by_shard.applyInArrow(join_shard, _JOINED_SCHEMA)
    next_level_counts = _store(
        _join_counts(_merge_blocks(exploded, levels[0]), count_table, levels[1:])
    )
    results = next_level_counts.withColumn(
        "wider", expr(f"shard DIV {FAN_OUT}")
    ).groupBy("wider", "block")
    return (
        _group_by_merged_block(exploded.drop("counts"), levels[0])
        .cogroup(results)
        .applyInArrow(propagate_counts, _JOINED_SCHEMA)
    )


def _iter_counts_by_word(
    block: pa.Table, joined: pa.Table, order: int, leave_one_out: bool
) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the corpus count of the n-gram ending at each word of a block, or 0 if none does.

    Shards are hash ranges, so the joined counts, sorted by shard, align with the block's sorted distinct n-grams.
    """
    lengths = block["lengths"][0].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    runs = []
    for is_complete, unsorted_grams in _hash_block_ngrams(block, order):
        grams, indices = _sort_ngram_hashes(unsorted_grams)
        is_first = mark_run_starts(grams)
        runs.append(
            (
                grams.compress(is_first),
                is_first,
                np.flatnonzero(is_complete).take(indices),
            )
        )
    distinct_grams = np.sort(np.concatenate([grams for grams, _, _ in runs]))
    distinct_grams = distinct_grams[mark_run_starts(distinct_grams)]
    corpus_counts = pc.list_flatten(joined.sort_by("shard")["counts"]).to_numpy()
    for grams, is_first, word_indices in runs:
        gram_counts = corpus_counts.take(np.searchsorted(distinct_grams, grams)).take(
            np.cumsum(is_first) - 1
        )
        if leave_one_out:
            doc_gram_ids = np.cumsum(
                is_first | mark_run_starts(doc_indices.take(word_indices))
            )
            gram_counts = np.maximum(
                gram_counts - np.bincount(doc_gram_ids).take(doc_gram_ids), 0
            )
        counts = np.zeros(len(doc_indices), np.int64)
        counts[word_indices] = gram_counts
        yield counts


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    model: BackoffConfig,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy()
    doc_indices, positions = expand_offsets(lengths_to_offsets(lengths))
    context_counts = np.maximum(
        n_corpus_words - leave_one_out * lengths[doc_indices], 1
    )
    ratios = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for counts in _iter_counts_by_word(block, joined, model.order, leave_one_out):
        np.divide(counts, context_counts, out=ratios, where=counts > 0)
        matched_order += counts > 0
        context_counts = np.maximum(np.roll(counts, 1), 1)
    backoff_steps = np.minimum(positions + 1, model.order) - matched_order

    def sum_by_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(dtype)

    scores = {
        "doc_id": block["doc_ids"][0].values,
        "n_words": lengths,
        "n_unknown": sum_by_document(matched_order == 0, np.int64),
        "n_backed_off": sum_by_document(backoff_steps > 0, np.int64),
        "log_score": sum_by_document(
            np.log(ratios) + backoff_steps * math.log(model.factor), np.float64
        ),
    }
    return pa.table(scores)


@tidy_scratch
def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unknown`, `n_backed_off`, `log_score` and `perplexity` per (doc_id, text) row.

    A word scores count(n-gram) / count(its first n - 1 words) for the longest n-gram ending in it that occurs in the
    corpus, times `model.factor` for each longer one that does not. An unknown word backs off once more, to
    1 / the corpus word count. `log_score` is the sum of the natural logarithms. N-grams do not cross documents,
    words are split on ASCII whitespace, and A-Z are lowercased.

    Without a `corpus`, each row is scored against all other rows (leave-one-out), since it would never back off if
    its own counts were included. Duplicates count as other rows. A null text or one without words has `log_score` 0
    and a null `perplexity`. Null and duplicate ids pass through. Texts are never truncated, and empty input returns
    no rows.
    """
    leave_one_out = corpus is None
    blocks, n_words = _encode_blocks(documents)
    corpus_blocks, n_corpus_words = (
        (blocks, n_words) if leave_one_out else _encode_blocks(corpus)
    )
    min_shards_per_pass = math.ceil(
        model.order * max(n_words, n_corpus_words) / SHARD_NGRAMS / model.passes
    )
    shards_per_pass = max(
        min_shards_per_pass,
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shard_width = -(-_HASH_RANGE // (shards_per_pass * model.passes))
    # A hash range spanning k shards is merged into k blocks, so each task holds about one shard's worth of n-grams.
    levels, span = [], 1
    while span * FAN_OUT < shards_per_pass:
        levels, span = [
            _MergeLevel(span * FAN_OUT, span * shard_width),
            *levels,
        ], span * FAN_OUT

    @tidy_scratch
    def run_join_pass(pass_index: int) -> DataFrame:
        hash_range = range(
            pass_index * shards_per_pass * shard_width,
            (pass_index + 1) * shards_per_pass * shard_width,
        )
        corpus_ngrams, query_ngrams = (
            _explode_ngrams(df, model.order, hash_range, span * shard_width)
            for df in (corpus_blocks, blocks)
        )
        # An n-gram that occurs only once appears in no other row, so leave-one-out scoring can prune it.
        count_table = _build_count_table(
            reduce(_merge_blocks, levels, corpus_ngrams), min_count=1 + leave_one_out
        )
        return _store(_join_counts(query_ngrams, _store(count_table), levels))

    def score(block: pa.Table, joined: pa.Table) -> pa.Table:
        return _score_block(block, joined, model, n_corpus_words, leave_one_out)

    joined = union_by_name(*map(run_join_pass, range(model.passes)))
    scores = (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )
    return _store(
        scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))
    )
