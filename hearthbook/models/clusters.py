"""Cluster symbols that are highly correlated, directly or transitively, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df).toDF("low", "least"), ["low"]
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df), ["high"], "inner")
    return joined_df.select(node.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node that is the `high` endpoint of an edge has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `component`, identified by the component's smallest node.

    The smallest node itself has no output row. Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) never increases the edge count and roughly halves each path per iteration.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("high"), least(*pairs_df.columns).alias("low")
    )
    edges_df = materialize(edges_df.filter(col("high") != col("low")))
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def correlation_clusters(
    pair_stats_df: DataFrame,
    universe_df: DataFrame,
    min_correlation: float = 0.9,
    min_months: int = 12,
) -> DataFrame:
    """Assign each watched symbol the `cluster_symbol` and `cluster_size` of its cluster of highly correlated symbols."""
    edges_df = pair_stats_df.filter(
        (col("months") >= min_months) & (col("correlation") >= min_correlation)
    )
    members_df = connected_components(edges_df.select("symbol_a", "symbol_b")).toDF(
        "symbol", "cluster_symbol"
    )
    cluster_sizes_df = members_df.groupBy("cluster_symbol").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments_df = universe_df.join(members_df, "symbol", "left").withColumn(
        "cluster_symbol", coalesce("cluster_symbol", "symbol")
    )
    return join_lookup(assignments_df, cluster_sizes_df, ["cluster_symbol"]).fillna(
        {"cluster_size": 1}
    )
