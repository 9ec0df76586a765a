"""Mix sources according to target weights, producing shuffled shards of word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Its target becomes an exact quota of
draws: every block once per full epoch, followed by a prefix of one more permutation. `splitting_tree` distributes the
quotas across the shards. Only sizes and ids are shuffled until `build_block_texts` is called to fetch the text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hearthbook.llm.batches import map_rows, map_text_batches
from hearthbook.llm.splitting_tree import Node, permute_indices
from hearthbook.llm.tables import document_key, select_keyed_texts, coalesce_to_empty
from hearthbook.llm.words import WHITESPACE_TRANSLATION, count_words
from hearthbook.toolkit.frames import create_local_df, repartition_by_keys
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_global_row_number
from hearthbook.toolkit.scratch import materialize

# Maximum number of sources in a splitting tree node.
SOURCES_PER_GROUP = 4_096
# Number of tree levels a task expands before the descendants are repartitioned. Does not affect the result.
LEVELS_PER_STAGE = 6

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_NODE_SCHEMA = (
    "first_shard bigint, end_shard bigint, group bigint, group_counts array<bigint>, sources array<bigint>, "
    "firsts array<bigint>, counts array<bigint>"
)
_SPAN_COLUMNS = ("shard", "position", "place", "first_word", "n_words")


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, using each source and word at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    blocks_per_shard: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.share, self.seed) < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"Out of range: {self}")


class MixPlan(NamedTuple):
    """The result of `mix_sources`.

    `sources` lists each `source` with its `weight`, `source_size` and `target`. `documents` holds each row's `size`.
    `spans` describes the block at each `position` of each `shard`: a span is `n_words` words of a document, starting
    at `first_word`, written at offset `place` in the block. All indices are zero-based.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def _with_source_weights(
    doc_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    source_sizes = materialize(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    numbered = add_global_row_number(
        source_sizes, [col("origin.source").asc_nulls_last()], "source_no"
    )
    if isinstance(weights, DataFrame):
        source_key = struct(col("source").cast("string").alias("source")).alias(
            "origin"
        )
        weighted = numbered.join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
    else:
        weight_index = ((col("source_no") - 1) % len(weights)).cast("int")
        weighted = numbered.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )
    weight = col("weight").cast("double")
    return weighted.withColumn(
        "weight", when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (config.share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add `words` (the rounded target), `n_blocks` (blocks in the source) and `quota` (draws needed for `words`)."""

    def block_count_sql(words_expr: str) -> str:
        return f"(({words_expr}) + {block_words - 1}) DIV {block_words}"

    count_cols = {
        "words": floor(col("target") + 0.5),
        "n_blocks": expr(block_count_sql("source_size")),
    }
    quota = expr(
        f"(words DIV source_size) * n_blocks + {block_count_sql('words % source_size')}"
    )
    return sources.withColumns(count_cols).withColumn(
        "quota", when(col("source_size") > 0, quota).otherwise(0)
    )


def _with_start_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, the word offset of each document within its source.

    Rows are range-partitioned and sorted, so a large source spans many tasks. Only one sum per partition is collected
    to the driver, to offset each partition's running totals by the total of the preceding partitions.
    """
    sort_cols = ["source_no", "lot", "key", "size"]
    hashed = doc_sizes.withColumn("lot", xxhash64("key", lit(seed)))
    partitioned = materialize(
        hashed.orderBy(*sort_cols).withColumn("slice", spark_partition_id())
    )
    partition_sums = sorted(partitioned.groupBy("slice").agg(F.sum("size")).collect())
    offsets = zip(
        (partition_id for partition_id, _ in partition_sums),
        accumulate((n_words for _, n_words in partition_sums), initial=0),
    )
    partition_offsets = create_local_df(
        doc_sizes.sparkSession, offsets, "slice int, shift bigint"
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    global_offset = (
        col("shift") + F.sum("size").over(running_window) - col("size")
    ).alias("before")
    doc_offsets = materialize(
        partitioned.join(broadcast(partition_offsets), "slice").select(
            *doc_sizes.columns, global_offset
        )
    )
    source_offsets = materialize(
        doc_offsets.groupBy("source_no").agg(F.min("before").alias("first"))
    )
    start = (col("before") - col("first")).alias("start")
    return join_lookup(doc_offsets, source_offsets, ["source_no"]).select(
        *doc_sizes.columns, start
    )


def _row_to_node(row: dict) -> Node:
    arrays = {
        name: np.array(value, np.int64)
        for name, value in row.items()
        if isinstance(value, list)
    }
    return Node(**row | arrays)


def _assign_draws_to_shards(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each source's draws, numbered from 0, to shard positions. Returns (shard, position, source_no, draw)."""
    members = sort_array(collect_list(struct("source_no", "quota")))
    group = expr(f"(source_no - 1) DIV {SOURCES_PER_GROUP}").alias("group")
    # Only one count per source group is collected to the driver.
    group_counts = [
        count
        for _, count in sorted(sources.groupBy(group).agg(F.sum("quota")).collect())
    ]
    n_shards = max(-(-sum(group_counts) // config.blocks_per_shard), 1)
    nodes = sources.groupBy(group).agg(
        members["source_no"].alias("sources"), members["quota"].alias("counts")
    )
    nodes = nodes.withColumns(
        {
            "first_shard": lit(0),
            "end_shard": lit(n_shards),
            "group_counts": lit(group_counts).cast("array<bigint>"),
            "firsts": array_repeat(lit(0), size("sources")),
        }
    )
    levels = LEVELS_PER_STAGE

    def split_nodes(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            vars(node)
            for row in rows
            for node in _row_to_node(row).descendants(levels, config.seed)
        )

    def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf in (
                _row_to_node(batch.slice(i, 1).to_pylist()[0])
                for i in range(batch.num_rows)
            ):
                source_nos, draws, positions = leaf.shuffled_draws(config.seed)
                shards = np.full(len(draws), leaf.first_shard)
                yield pa.record_batch(
                    {
                        "shard": shards,
                        "position": positions,
                        "source_no": source_nos,
                        "draw": draws,
                    }
                )

    for _ in range(0, (n_shards - 1).bit_length(), levels):
        nodes = repartition_by_keys(
            map_rows(
                nodes, split_nodes, _NODE_SCHEMA, lambda node: 24 * len(node["counts"])
            ),
            "first_shard",
            "group",
        )
    return nodes.mapInArrow(
        generate_draws, "shard bigint, position bigint, source_no bigint, draw bigint"
    )


def _assign_blocks_to_draws(
    draws: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a `block` and `length` to each draw. A source's trailing partial block is drawn last in every epoch."""
    block_words = config.block_words

    @arrow_udf("bigint")
    def permute_udf(indices: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(
            permute_indices(
                indices.to_numpy(), sizes.to_numpy(), keys.to_numpy().view(np.uint64)
            )
        )

    epoch = expr("draw DIV n_blocks")
    index_in_epoch = col("draw") % col("n_blocks")
    block = permute_udf(
        index_in_epoch,
        expr(f"source_size DIV {block_words}"),
        xxhash64("origin", epoch, lit(config.seed)),
    )
    remaining_words = (
        least("source_size", col("words") - epoch * col("source_size"))
        - index_in_epoch * block_words
    )
    length = least(remaining_words, lit(block_words)).alias("length")
    joined = join_lookup(draws, sources, ["source_no"], "inner")
    return joined.select(
        "shard",
        "position",
        "source_no",
        epoch.alias("epoch"),
        block.alias("block"),
        length,
    )


def _compute_spans(
    documents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("start")
    doc_end = col("start") + col("size")
    block_start = col("block") * block_words
    block_range = sequence(
        expr(f"start DIV {block_words}"), expr(f"(start + size - 1) DIV {block_words}")
    )
    doc_blocks = documents.filter(col("size") > 0).withColumn(
        "block", explode(block_range)
    )
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("length"))
    span_cols = {
        "place": span_start - block_start,
        "first_word": span_start - doc_start,
        "n_words": span_end - span_start,
    }
    spans = (
        doc_blocks.join(blocks, ["source_no", "block"])
        .withColumns(span_cols)
        .filter(col("n_words") > 0)
    )
    return spans.select(
        *_SPAN_COLUMNS, "epoch", "key.doc_id", "key", "source_no", "start"
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix of the documents (doc_id, source, text) in which each source meets its target to the nearest word.

    `weights` is a table of (source, weight), or a list that is cycled over the sources in code point order, null last.
    Duplicate table entries are summed, and sources without a positive, finite weight are excluded. If all remaining
    sources reach `max_epochs`, the mix is smaller than requested. The result is deterministic for the same rows and
    config, regardless of partitioning.

    Rows with a null source are treated as one source. Each row is a separate document, even if its id is null or
    duplicated. Null and blank texts have no words, and long texts span as many blocks as needed. Other columns are
    ignored, and empty input produces an empty mix.
    """
    source_key = struct(documents["source"].cast("string").alias("source")).alias(
        "origin"
    )
    texts = documents.select(
        document_key(documents).alias("key"),
        source_key,
        coalesce_to_empty("text").alias("text"),
    )
    doc_sizes = materialize(
        map_text_batches(
            texts,
            lambda batch: [count_words(batch, WHITESPACE_TRANSLATION)],
            "size bigint",
        )
    )
    sources = materialize(
        _with_quotas(
            _with_targets(_with_source_weights(doc_sizes, weights), config),
            config.block_words,
        )
    )
    with_source_no = join_lookup(
        doc_sizes, sources.select("origin", "source_no"), ["origin"]
    ).drop("origin")
    doc_offsets = _with_start_offsets(with_source_no, config.seed)
    blocks = materialize(
        _assign_blocks_to_draws(
            _assign_draws_to_shards(sources, config), sources, config
        )
    )
    source_summary = sources.select(
        "source_no", "origin.source", "weight", "source_size", "target"
    )
    return MixPlan(
        source_summary,
        doc_offsets,
        _compute_spans(doc_offsets, blocks, config.block_words),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's `size`, source size and `target`, and sampled word count (`taken`), including repeats."""
    sampled_counts = plan.spans.groupBy("source_no", "start").agg(
        F.sum("n_words").alias("taken")
    )
    # An empty document has the same start offset as the next one, so it must not match in the join.
    with_counts = join_lookup(
        plan.documents, sampled_counts, ["source_no", "start"], where=col("size") > 0
    ).fillna({"taken": 0})
    with_sources = join_lookup(with_counts, plan.sources, ["source_no"])
    return with_sources.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def _extract_span_texts(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        word_bounds = np.fromiter(
            (
                offset
                for word in _WORD_PATTERN.finditer(row["text"])
                for offset in word.span()
            ),
            np.int64,
        )
        for span in row["spans"]:
            start = span["first_word"]
            end = span["first_word"] + span["n_words"]
            yield {
                **span,
                "source_no": row["source_no"],
                "text": row["text"][word_bounds[2 * start] : word_bounds[2 * end - 1]],
            }


def build_block_texts(
    plan: MixPlan, documents: DataFrame, separator: str = "\n\n"
) -> DataFrame:
    """Return the `shard`, `position`, `source`, `n_words` and `text` of every block, sorted within each shard.

    `documents` must be the data that was passed to `mix_sources`. Whitespace within a document is preserved, and
    documents are joined with `separator`.
    """
    spans_by_doc = plan.spans.groupBy("source_no", "start", "key").agg(
        collect_list(struct(*_SPAN_COLUMNS)).alias("spans")
    )
    with_texts = join_lookup(
        spans_by_doc,
        select_keyed_texts(documents).dropDuplicates(["key"]),
        ["key"],
        "inner",
    )
    schema = (
        ", ".join(f"{name} bigint" for name in (*_SPAN_COLUMNS, "source_no"))
        + ", text string"
    )
    span_texts = map_rows(
        with_texts, _extract_span_texts, schema, weigh=lambda span: len(span["text"])
    )
    text = array_join(
        sort_array(collect_list(struct("place", "text")))["text"], separator
    ).alias("text")
    by_shard = join_lookup(span_texts, plan.sources, ["source_no"]).repartition("shard")
    blocks = by_shard.groupBy("shard", "position", "source").agg(
        F.sum("n_words").alias("n_words"), text
    )
    return blocks.sortWithinPartitions("shard", "position")
