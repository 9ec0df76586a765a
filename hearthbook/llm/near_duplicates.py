"""Cluster near-duplicate documents using MinHash LSH, candidate verification and connected components.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. A set is pruned from a bucket if too few of its shingles occur in other sets for it to match any member. This
   empties the buckets that form around boilerplate.
3. Each bucket member is compared with the bucket's pivot, its most representative member. This takes linear time and
   connects even a huge cluster whose members are similar to the original but not to each other.
4. Buckets that still span multiple components are merged when their members largely overlap, so that a group of
   near misses is searched once instead of once per band.
5. These buckets are split into tiles of bounded size that cover every pair not yet connected. One matrix product per
   tile rules out the pairs with too little overlap, and each tile emits only edges that join two components.

Every edge must pass the signature check and then the exact Jaccard check on the full sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from hearthbook.llm.batches import (
    to_list_array,
    map_text_batches,
    matrix_to_list_array,
    lengths_to_offsets,
)
from hearthbook.llm.components import connected_components
from hearthbook.llm.minhash import MinHash
from hearthbook.llm.overlaps import compute_overlap_upper_bounds
from hearthbook.llm.tables import document_key, select_keyed_texts
from hearthbook.toolkit.frames import first_per_key, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, tidy_scratch

# A tile compares two blocks of a bucket. A block holds about BLOCK_SETS sets, or fewer if it reaches BLOCK_SHINGLES.
BLOCK_SETS = 1_024
BLOCK_SHINGLES = 1 << 20

_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("other", pa.int64())])


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each id's shingle set size and digest, signature (the low byte of each MinHash value) and LSH buckets."""

    def sketch_batch(batch: pa.Array) -> list:
        sets = minhash.shingle_sets(batch)
        minima = minhash.minima(sets)
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        return [
            sizes,
            digests,
            matrix_to_list_array(minima.astype(np.int8)),
            matrix_to_list_array(minhash.band_keys(minima)),
        ]

    schema = "n_shingles bigint, digest binary, signature array<tinyint>, buckets array<bigint>"
    return first_per_key(
        map_text_batches(texts, sketch_batch, schema),
        ["doc_id"],
        col("text_hash"),
        n_rows=count("*"),
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return (node, n_shingles, bucket, bucket_size, shortest) for each member of a bucket with multiple members."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("bucket_size"), F.min("n_shingles").alias("shortest")
    )
    return join_lookup(
        members, buckets.filter(col("bucket_size") > 1), ["bucket"], "inner"
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return (node, signature, shingles) for nodes that share a bucket. No other shingle sets are ever stored."""

    def shingle_batch(batch: pa.Array) -> list:
        sets = minhash.shingle_sets(batch)
        return [
            to_list_array(
                lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
            )
        ]

    candidate_nodes = members.select("node").distinct()
    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        materialize(candidate_nodes), "node", "left_semi"
    )
    with_signatures = candidate_texts.join(nodes, ["node", "text_hash"]).select(
        "node", "signature", "text"
    )
    return map_text_batches(
        with_signatures.dropDuplicates(["node"]),
        shingle_batch,
        "shingles array<bigint>",
    )


def _compute_node_stats(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute each node's `n_private` (count of shingles in no other set) and `company` (sum of its bucket sizes)."""
    by_shingle = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    private_shingles = by_shingle.agg(
        when(count("*") == 1, F.min("node")).alias("node")
    ).dropna()
    combined = union_by_name(
        private_shingles.withColumn("is_private", lit(True)),
        members.select("node", "bucket_size"),
    )
    return combined.groupBy("node").agg(
        count("is_private").alias("n_private"), F.sum("bucket_size").alias("company")
    )


def _filter_viable_members(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that would match their bucket's smallest set if it contained all their non-private shingles."""
    max_overlap = col("n_shingles") - col("n_private")
    is_viable = 100 * max_overlap >= minhash.percent * (
        col("n_private") + greatest("shortest", max_overlap)
    )
    return (
        members.join(_compute_node_stats(members, sets), "node")
        .filter(is_viable)
        .drop("bucket_size", "shortest")
    )


def _with_pivots(viable_members: DataFrame) -> DataFrame:
    """Return (node, n_shingles, bucket, pivot, bucket_size) for every viable bucket member except the pivot.

    The pivot has the fewest private shingles, with ties broken by the largest sum of bucket sizes. Regardless of ids,
    this selects the original among edited copies, and the page with the least added content among templated pages.
    """
    pivot = min_by("node", struct("n_private", -col("company"), "node"))
    buckets = viable_members.groupBy("bucket").agg(
        pivot.alias("pivot"), count("*").alias("bucket_size")
    )
    members = viable_members.select("node", "n_shingles", "bucket")
    return join_lookup(
        members, buckets, ["bucket"], "inner", where=col("node") != col("pivot")
    )


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def join_node_and_pivot_values(pairs: DataFrame, column: str) -> DataFrame:
        values = sets.select("node", column)
        return join_lookup(
            pairs.join(values, "node"),
            values.toDF("pivot", f"pivot_{column}"),
            ["pivot"],
            "inner",
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = map(
                minhash.are_alike,
                _to_numpy(batch["shingles"]),
                _to_numpy(batch["pivot_shingles"]),
            )
            yield batch.select(["node", "pivot"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    signature_matches = zip_with(
        "signature", "pivot_signature", lambda left, right: left == right
    )
    with_signatures = join_node_and_pivot_values(
        members.select("node", "pivot").distinct(), "signature"
    )
    candidates = with_signatures.filter(
        size(array_remove(signature_matches, False)) >= minhash.min_agreement
    ).select("node", "pivot")
    return join_node_and_pivot_values(candidates, "shingles").mapInArrow(
        verify_pairs, "node bigint, pivot bigint"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _plan_bucket_tiles(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket's `largest` component, block counts and `cost` (total load of its tiles)."""
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    other_load = F.sum("load") - F.max("load")
    n_other_blocks = ceil(other_load / BLOCK_SHINGLES)
    n_largest_blocks = ceil(F.max("load") / BLOCK_SHINGLES)
    layouts = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        n_largest_blocks.alias("joined_blocks"),
        n_other_blocks.alias("loose_blocks"),
        (
            n_other_blocks.cast("double") * F.sum("load")
            + n_largest_blocks.cast("double") * other_load
        ).alias("cost"),
    )
    return layouts.filter(col("loose_blocks") > 0)


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return (bucket, node, component, load, cost) for members of buckets that span multiple components."""
    load = greatest(col("n_shingles"), lit(BLOCK_SHINGLES // BLOCK_SETS)).alias("load")
    candidates = members.filter(col("bucket_size") > 2).select("bucket", "node", load)
    labelled = _with_component(candidates, components)
    return join_lookup(
        labelled,
        _plan_bucket_tiles(labelled).select("bucket", "cost"),
        ["bucket"],
        "inner",
    )


def _merge_bucket_families(unresolved: DataFrame) -> DataFrame:
    """Merge each family of buckets into one where that lowers the cost. Returns (bucket, node, component, load).

    A bucket's family is keyed by the highest-cost bucket that shares a member with it. Buckets are merged but never
    split, so two sets that shared a bucket still do.
    """
    costliest_buckets = unresolved.groupBy("node").agg(
        F.max(struct("cost", "bucket")).alias("dearest")
    )
    family = xxhash64(F.max("dearest")["bucket"]).alias("family")
    families = materialize(
        unresolved.join(costliest_buckets, "node").groupBy("bucket", "cost").agg(family)
    )
    members = join_lookup(unresolved, families.drop("cost"), ["bucket"], "inner")

    def reassign_buckets(df: DataFrame, bucket: Column) -> DataFrame:
        return df.select(bucket.alias("bucket"), "node", "component", "load").distinct()

    merged_costs = _plan_bucket_tiles(
        reassign_buckets(members, col("family"))
    ).withColumnRenamed("bucket", "family")
    separate_costs = families.groupBy("family").agg(F.sum("cost").alias("cost_apart"))
    families_to_merge = merged_costs.join(separate_costs, "family").filter(
        col("cost") < col("cost_apart")
    )
    merged_buckets = families_to_merge.select("family", col("family").alias("pool"))
    return reassign_buckets(
        join_lookup(members, merged_buckets, ["family"]), coalesce("pool", "bucket")
    )


def _tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign the members of multi-component buckets to tiles (bucket, low, high).

    Members of a bucket's largest component go in its last blocks, which are not paired with each other.
    """
    merged = materialize(
        _merge_bucket_families(
            materialize(_get_unresolved_members(members, components))
        )
    )
    n_other_blocks = col("loose_blocks")
    n_largest_blocks = col("joined_blocks")
    is_outside_largest = col("component") != col("largest")
    node_hash = xxhash64("node")
    block_pairs = join_lookup(
        merged, _plan_bucket_tiles(merged), ["bucket"], "inner"
    ).select(
        "bucket",
        "node",
        "component",
        when(is_outside_largest, pmod(node_hash, n_other_blocks))
        .otherwise(n_other_blocks + pmod(node_hash, n_largest_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_outside_largest, n_other_blocks + n_largest_blocks).otherwise(
                    n_other_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return block_pairs.withColumns(tile_keys).drop("partner")


def _search_tile(tile: pa.Table, minhash: MinHash, min_agreement: int) -> pa.Table:
    """Return edges that join the tile's components wherever a set in its low block matches one in its high block."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    blocks = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    signatures = np.stack(_to_numpy(tile["signature"]))
    sets = _to_numpy(tile["shingles"])
    edges = []
    low_rows = np.flatnonzero(blocks == low)
    high_rows = np.flatnonzero(blocks == high)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    max_overlaps = compute_overlap_upper_bounds(sets, low_rows, high_rows)
    is_candidate = (
        100 + minhash.percent
    ) * max_overlaps >= minhash.percent * np.add.outer(
        sizes[low_rows], sizes[high_rows]
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        row = low_rows[i]
        candidates = high_rows[is_candidate[i]]
        candidates = candidates[labels[candidates] != labels[row]]
        for other in candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
        ]:
            if labels[other] != labels[row] and minhash.are_alike(
                sets[row], sets[other]
            ):
                edges.append({"node": labels[row], "other": labels[other]})
                labels[labels == labels[other]] = labels[row]
    return pa.Table.from_pylist(edges, _EDGE_SCHEMA)


def _find_remaining_edges(
    members: DataFrame, components: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    search = partial(_search_tile, minhash=minhash, min_agreement=minhash.min_agreement)
    tiles = (
        _tiles(members, components).join(sets, "node").groupBy("bucket", "low", "high")
    )
    return tiles.applyInArrow(lambda tile: search(tile), "node bigint, other bigint")


@tidy_scratch
def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster the documents (doc_id, text), returning (doc_id, n_shingles, component_id, kept, text_hash, n_rows).

    `component_id` is the smallest id in the connected component of similar documents, and that document is `kept`.
    Words are split on ASCII whitespace, and A-Z are lower-cased. Null, empty and blank texts never match.
    Rows that share an id are treated as one document, using the text with the smallest `text_hash`; `n_rows` counts
    them. Rows with a null id are ignored. Long texts are never truncated, and empty input produces no rows.
    """
    texts = (
        select_keyed_texts(documents)
        .select("key.*", "text")
        .filter(col("doc_id").isNotNull())
    )
    sketches = materialize(_compute_sketches(texts, minhash))
    distinct_sets = first_per_key(
        sketches.filter(col("n_shingles") > 0), ["digest"], col("doc_id")
    )
    nodes = materialize(distinct_sets.withColumnRenamed("doc_id", "node"))
    collisions = materialize(_get_bucket_members(nodes))
    sets = materialize(_build_shingle_sets(texts, nodes, collisions, minhash))
    members = materialize(
        _with_pivots(materialize(_filter_viable_members(collisions, sets, minhash)))
    )

    pivot_components = connected_components(_find_pivot_edges(members, sets, minhash))
    components = connected_components(
        pivot_components.union(
            _find_remaining_edges(members, pivot_components, sets, minhash)
        )
    )

    digest_components = _with_component(nodes, components).select("digest", "component")
    component = coalesce("component", "doc_id")
    cluster_cols = component.alias("component_id"), (component == col("doc_id")).alias(
        "kept"
    )
    labelled = join_lookup(sketches, digest_components, ["digest"])
    return materialize(
        labelled.select("doc_id", "n_shingles", *cluster_cols, "text_hash", "n_rows")
    )


@tidy_scratch
def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one full row per document that `find_near_duplicates` keeps. Rows with a null id are also retained."""
    clusters = find_near_duplicates(documents, minhash)
    has_duplicate_id = col("n_rows") > 1
    excluded_ids = materialize(
        clusters.filter(~col("kept") | has_duplicate_id).select("doc_id")
    )
    unique_docs = documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )

    key = struct("doc_id", "text_hash").alias("key")
    keys_to_restore = materialize(
        clusters.filter(col("kept") & has_duplicate_id).select(key)
    )
    if keys_to_restore.isEmpty():
        return unique_docs
    duplicate_id_docs = documents.join(
        keys_to_restore, document_key(documents) == keys_to_restore["key"], "left_semi"
    )
    rows = duplicate_id_docs.select("doc_id", struct("*").alias("row"))
    return unique_docs.union(
        first_per_key(rows, ["doc_id"], to_json("row")).select("row.*")
    )
