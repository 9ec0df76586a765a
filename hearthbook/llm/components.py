"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge always points from a `node` to a smaller `parent`. Neither step adds edges or collects a node's adjacency
list: the smallest neighbour is computed by aggregation and joined back with a skew-aware join that splits hot keys.
"""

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
from hearthbook.toolkit.scratch import materialize, tidy_scratch


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_lookup(edges, min_grandparents, ["parent"]).select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    relinked_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    joined = join_lookup(edges, _get_min_parents(edges), ["node"])
    return joined.select(
        relinked_node.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter((col("is_child") == 1) & (col("degree") > 1)).isEmpty()


@tidy_scratch
def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the two-column edge list `links`, labelling each component by its smallest node.

    The smallest node of each component has no output row. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Each iteration is materialized to shared storage, so losing an executor only recomputes part of one
    iteration.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "parent"
    )
    edges = materialize(
        links.select(*endpoints).filter(col("node") > col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
