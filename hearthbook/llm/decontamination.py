"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. Texts are never shuffled, and words are compared exactly rather than by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from hearthbook.llm import batches
from hearthbook.llm.batches import (
    batch_by_weight,
    to_list_array,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from hearthbook.llm.quotations import BenchmarkNgramMatches, Shard
from hearthbook.llm.suffix_array import SuffixArray
from hearthbook.llm.tables import document_key, select_keyed_texts, coalesce_to_empty
from hearthbook.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, split_words
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.scratch import materialize, tidy_scratch

WINDOW_WORDS = 10
# Bytes of benchmark data sent to the tasks at a time. Larger benchmarks take multiple passes over materialized shards.
BENCHMARK_BLOCK_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 64
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_PASSAGES_TYPE = "array<struct<start: bigint, length: bigint>>"
_MATCHES_TYPE = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, passages {_PASSAGES_TYPE}, matches {_MATCHES_TYPE}"
_SHARD_SCHEMA = f"keys array<{_KEY_TYPE}>, vocabulary array<string>, offsets array<bigint>, symbols array<int>, order array<bigint>"


@dataclass(frozen=True)
class _BenchmarkBlock:
    """The ids and tokenized texts of one block of benchmark items."""

    ids: pa.Array
    words: TokenizedTexts


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[_BenchmarkBlock]:
    """Yield the items in size-bounded blocks. Always yields at least one, so document word counts are computed."""
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    items_df = benchmark.select(
        col("item_id").cast("string"), coalesce_to_empty("text").alias("text")
    ).withColumn("size", item_bytes)
    blocks = batch_by_weight(
        items_df.toLocalIterator(), lambda item: item.size, BENCHMARK_BLOCK_BYTES
    )
    block = next(blocks, [])
    while block is not None:
        ids, texts = (
            pa.array([item[name] for item in block], pa.string())
            for name in ("item_id", "text")
        )
        yield _BenchmarkBlock(ids, split_words(texts, PUNCTUATION_TRANSLATION))
        block = next(blocks, None)


def _find_overlaps(shard: Shard, block: _BenchmarkBlock, window_words: int) -> list:
    ngram_matches = BenchmarkNgramMatches(shard, block.words, window_words)
    return [
        np.diff(shard.offsets) - 1,
        ngram_matches.passages(),
        ngram_matches.longest_matches(block.ids),
    ]


def _build_shard_index(documents: DataFrame) -> DataFrame:
    """Return one row per shard, holding its document keys and suffix array."""
    shard_bytes = batches.SLICE_BYTES

    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in slice_texts_by_bytes(batch["text"], shard_bytes):
                keys = batch["key"][row_slice]
                shard = Shard.of(batch["text"][row_slice])
                arrays = (
                    keys,
                    shard.vocabulary.cast(pa.string()),
                    shard.offsets,
                    shard.index.symbols,
                    shard.index.order,
                )
                yield pa.record_batch(
                    {
                        str(i): to_list_array(lengths_to_offsets([len(array)]), array)
                        for i, array in enumerate(arrays)
                    }
                )

    return materialize(
        select_keyed_texts(documents).mapInArrow(index_partition, _SHARD_SCHEMA)
    )


def _search_shard_index(
    shards_df: DataFrame, block: _BenchmarkBlock, window_words: int
) -> DataFrame:
    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_index in range(batch.num_rows):
                keys, vocabulary, *numeric_arrays = (
                    column[row_index].values for column in batch.columns
                )
                offsets, symbols, order = (
                    values.to_numpy() for values in numeric_arrays
                )
                overlaps = _find_overlaps(
                    Shard(vocabulary, offsets, SuffixArray(symbols, order)),
                    block,
                    window_words,
                )
                yield pa.record_batch(
                    [keys, *overlaps], ["key", "n_words", "passages", "matches"]
                )

    return shards_df.mapInArrow(
        search_partition, f"key {_KEY_TYPE}, {_FINDINGS_SCHEMA}"
    )


def _run_search_passes(
    documents: DataFrame, blocks: Iterator[_BenchmarkBlock], window_words: int
) -> Iterator[DataFrame]:
    """Yield every document's `key` and overlaps for each benchmark block. Each suffix array is built only once."""
    first_blocks = list(islice(blocks, 2))
    if len(first_blocks) == 1:
        texts_df = select_keyed_texts(documents)
        yield batches.map_text_batches(
            texts_df,
            lambda texts: _find_overlaps(
                Shard.of(texts), first_blocks[0], window_words
            ),
            _FINDINGS_SCHEMA,
        )
    else:
        shards_df = _build_shard_index(documents)
        yield from (
            _search_shard_index(shards_df, block, window_words)
            for block in chain(first_blocks, blocks)
        )


def _is_uncontaminated(
    text: Column, block: _BenchmarkBlock, window_words: int
) -> Column:
    """Return a boolean column that is true where the text shares no passage with the benchmark block."""
    shard_bytes = batches.SLICE_BYTES

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        shards = (
            Shard.of(texts[row_slice])
            for row_slice in slice_texts_by_bytes(texts, shard_bytes)
        )
        passage_counts = [
            BenchmarkNgramMatches(shard, block.words, window_words)
            .passages()
            .value_lengths()
            for shard in shards
        ]
        return pc.equal(
            pa.chunked_array(passage_counts, pa.int32()).combine_chunks(), 0
        )

    return is_clean(coalesce_to_empty(text))


def _validate_window_size(window_words: int) -> None:
    if window_words < 1:
        raise ValueError("A window needs at least one word.")


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by the union of the passages, which must be sorted by start position."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["start"] + passage["length"])
        word_count = acc["words"] + end - greatest(acc["end"], passage["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("bigint")
    return aggregate(
        passages, struct(zero.alias("words"), zero.alias("end")), merge_passage
    )["words"]


def _merge_pass_results(passes: list[DataFrame]) -> DataFrame:
    """Merge each document's passages and matches across all passes."""
    if len(passes) == 1:
        return passes[0]
    column_types = {"passages": _PASSAGES_TYPE, "matches": _MATCHES_TYPE}
    contaminated_df = union_by_name(*passes).filter(size("passages") > 0)
    merged_df = materialize(
        contaminated_df.groupBy("key").agg(
            *[flatten(collect_set(name)).alias(name) for name in column_types]
        )
    )
    coalesced_cols = {
        name: coalesce(name, F.array().cast(data_type))
        for name, data_type in column_types.items()
    }
    return (
        passes[0]
        .drop(*column_types)
        .join(merged_df, "key", "left")
        .withColumns(coalesced_cols)
    )


@tidy_scratch
def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the passages that each document (doc_id, text) shares with the benchmark items (item_id, text).

    A passage must span at least `window_words` words or match a shorter item in full. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Each output row has the document's `key`, `doc_id` and:

    - `matches`: one longest passage per matched item, as `start`, `length`, `item_id` and `item_start` (in words,
      zero-based);
    - `n_words`, `n_hit` (the number of words covered by any passage) and `longest_match`;
    - `item_ids` (the distinct ids of the matched items, sorted as strings) and `contaminated`.

    A null text has no words, and an item with no words matches nothing. An item with a null id still contaminates a
    document but is omitted from `item_ids`. Duplicate items count once; duplicate documents and null ids are preserved.
    Texts are searched in full, regardless of length. Empty input returns no rows, and an empty benchmark no passages.
    """
    _validate_window_size(window_words)
    passes = [
        materialize(pass_df)
        for pass_df in _run_search_passes(
            documents, _iter_benchmark_blocks(benchmark), window_words
        )
    ]
    matches = sort_array(array_distinct("matches"))
    return (
        _merge_pass_results(passes)
        .withColumn("matches", matches)
        .select(
            "key",
            "key.doc_id",
            "matches",
            "n_words",
            _count_covered_words(sort_array("passages")).alias("n_hit"),
            coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
            sort_array(array_distinct(array_compact("matches.item_id"))).alias(
                "item_ids"
            ),
            (size("passages") > 0).alias("contaminated"),
        )
    )


@tidy_scratch
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag, preserving all columns.

    If the benchmark fits in one block, the rows are filtered in a single scan with no shuffle. Otherwise, each pass
    materializes only the keys of the rows to drop.
    """
    _validate_window_size(window_words)
    blocks = _iter_benchmark_blocks(benchmark)
    first_blocks = list(islice(blocks, 2))
    if len(first_blocks) == 1:
        return documents.filter(
            _is_uncontaminated(documents["text"], first_blocks[0], window_words)
        )
    passes = _run_search_passes(documents, chain(first_blocks, blocks), window_words)
    contaminated_keys_df = union_by_name(
        *[
            materialize(pass_df.filter(size("passages") > 0).select("key"))
            for pass_df in passes
        ]
    )
    return documents.join(
        contaminated_keys_df,
        document_key(documents) == contaminated_keys_df["key"],
        "left_anti",
    )
