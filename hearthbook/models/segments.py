"""Segment households with a similar spending mix by running k-means on their category shares.

Profiles and centroids are stored in long format, one row per category present, so the number of categories is unbounded.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from hearthbook.operators.transactions import charges
from hearthbook.toolkit.frames import create_local_df, run_concurrently
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_global_row_number
from hearthbook.toolkit.scratch import materialize

# k-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
_SEEDS = (1, 2, 3)
_SAME_PROFILE_TOLERANCE = 1e-12


class Segmentation(NamedTuple):
    """Household assignments and centroids (`households` count and non-zero mean `share` per segment and category)."""

    members: DataFrame
    centres: DataFrame


def _build_sparse_features(shares: DataFrame) -> DataFrame:
    """Build each household's sparse `features` vector. Parsing JSON is the only way to do so without a Python UDF."""
    category_index = materialize(
        add_global_row_number(
            shares.select("category").distinct(), ["category"], "place"
        )
    )
    entries = sort_array(
        collect_list(struct((col("place") - 1).alias("index"), "share"))
    )
    profiles = (
        join_lookup(shares, category_index, ["category"])
        .groupBy("household_id")
        .agg(entries.alias("entries"))
    )
    fields = {
        "type": 0,
        "size": category_index.count(),
        "indices": col("entries.index"),
        "values": col("entries.share"),
    }
    vector_struct = struct(
        *[lit(value).alias(name) for name, value in fields.items()]
    ).alias("features")
    parsed = from_json(
        to_json(struct(vector_struct)), StructType().add("features", VectorUDT())
    )
    return profiles.select("household_id", parsed["features"].alias("features"))


def _clustered(shares: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means and return (household_id, segment), numbering the non-empty segments from 1."""
    features = materialize(_build_sparse_features(shares))
    fit_tasks = [
        partial(KMeans(k=num_segments, maxIter=30, tol=1e-3, seed=seed).fit, features)
        for seed in _SEEDS
    ]
    model = min(
        run_concurrently(shares.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    non_empty_clusters = [
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    ]
    segment = (
        array_position(lit(non_empty_clusters), col("prediction"))
        .cast("int")
        .alias("segment")
    )
    return materialize(model.transform(features).select("household_id", segment))


def _compute_centroids(shares: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the mean profile of each segment's members."""
    sizes = members.groupBy("segment").agg(count("*").alias("households"))
    sums = (
        join_lookup(shares, members, ["household_id"], "inner")
        .groupBy("segment", "category")
        .sum("share")
    )
    mean = (col("sum(share)") / col("households")).alias("share")
    # Safe to broadcast: one row per segment.
    return materialize(
        sums.join(broadcast(sizes), "segment").select(
            "segment", "households", "category", mean
        )
    )


def _compute_centroid_distances(
    shares: DataFrame, members: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each member's Euclidean `distance` to its centroid, including categories that only the centroid has."""
    means = centroids.select("segment", "category", col("share").alias("mean"))
    centroid_stats = means.groupBy("segment").agg(
        count("*").alias("categories"), F.sum(F.pow("mean", 2)).alias("whole")
    )
    member_stats = (
        join_lookup(
            join_lookup(shares, members, ["household_id"]),
            means,
            ["segment", "category"],
        )
        .groupBy("household_id", "segment")
        .agg(
            F.sum(F.pow(col("share") - coalesce("mean", lit(0.0)), 2)).alias("apart"),
            coalesce(F.sum(F.pow("mean", 2)), lit(0.0)).alias("met"),
            count("mean").alias("categories_met"),
        )
    )
    unmatched_sum_sq = when(
        col("categories_met") < col("categories"), col("whole") - col("met")
    )
    distance = sqrt(col("apart") + greatest(unmatched_sum_sq, lit(0.0))).alias(
        "distance"
    )
    # Safe to broadcast: one row per segment.
    return member_stats.join(broadcast(centroid_stats), "segment").select(
        "household_id", "segment", distance
    )


def _split_segment(
    shares: DataFrame, members: DataFrame, seed_household_id: int, segment: int
) -> DataFrame:
    """Move households to a new segment if they are closer to the seed household than to their current centroid."""
    reassigned = members.select("household_id", lit(segment).alias("segment"))
    seed_distances = _compute_centroid_distances(
        shares,
        reassigned,
        _compute_centroids(
            shares, reassigned.filter(col("household_id") == seed_household_id)
        ),
    )
    return (
        members.union(seed_distances)
        .groupBy("household_id")
        .agg(min_by("segment", struct("distance", "segment")).alias("segment"))
    )


def spending_segments(tagged: DataFrame, num_segments: int = 6) -> Segmentation:
    """Cluster households into `num_segments` segments, or fewer if there are not enough distinct spending profiles."""
    spark = tagged.sparkSession
    category_spend = materialize(
        charges(tagged)
        .groupBy("household_id", "category")
        .agg(F.sum(-col("amount")).alias("spent"))
    )
    if category_spend.isEmpty():
        return Segmentation(
            create_local_df(
                spark,
                [],
                "household_id bigint, top_category string, segment int, distance double",
            ),
            create_local_df(
                spark,
                [],
                "segment int, households bigint, category string, share double",
            ),
        )
    households = category_spend.groupBy("household_id").agg(
        min_by("category", struct(-col("spent"), "category")).alias("top_category"),
        F.sum("spent").cast("double").alias("all_spent"),
    )
    share = (col("spent") / col("all_spent")).alias("share")
    shares = materialize(
        join_lookup(category_spend, households, ["household_id"]).select(
            "household_id", "category", share
        )
    )

    assignments = _clustered(shares, num_segments)
    # If k-means leaves a segment empty, reseed it with the household farthest from its centroid.
    while True:
        centroids = _compute_centroids(shares, assignments)
        members = materialize(
            _compute_centroid_distances(shares, assignments, centroids)
        )
        num_non_empty, farthest = members.agg(
            F.max("segment"), F.max(struct("distance", "household_id"))
        ).first()
        if num_non_empty == num_segments or farthest.distance < _SAME_PROFILE_TOLERANCE:
            return Segmentation(
                households.drop("all_spent").join(members, "household_id"), centroids
            )
        assignments = materialize(
            _split_segment(shares, members, farthest.household_id, num_non_empty + 1)
        )
