"""Find each symbol's most correlated peers without computing the full correlation matrix.

After mean-centring and L2 normalisation, the correlation of two return series is their dot product. The series are
clustered into cells by k-means, and each is compared only with the members of its nearest cells (an inverted file
index; Jégou et al., 2011). Probing is adaptive: a symbol's own cell provides an initial set of peers, and further
cells are probed if their boundary is close relative to the distance to the farthest of those peers.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from hearthbook.functions import vectors
from hearthbook.toolkit.frames import create_local_df, repartition_by_keys
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, tidy_scratch
from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS_PER_TILE = 2_048
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "symbol string, peer string, correlation double"


def _compute_boundary_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute each point's distance to the hyperplane halfway between its nearest centroid and each other centroid.

    This is a lower bound on the distance to any member of that cell. The point's own cell is set to -1.
    """
    squared_norms = (centroids**2).sum(axis=1)
    distance_scores = squared_norms / 2 - points @ centroids.T
    nearest_cell = distance_scores.argmin(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(
            squared_norms[nearest_cell, None]
            + squared_norms
            - 2 * centroids[nearest_cell] @ centroids.T,
            1e-18,
        )
    )
    boundary_distances = (
        distance_scores - distance_scores.min(axis=1, keepdims=True)
    ) / centroid_distances
    boundary_distances[np.arange(len(points)), nearest_cell] = -1
    return boundary_distances


def _find_top_matches(
    queries: pd.DataFrame, members: pd.DataFrame, peers: int
) -> pd.DataFrame:
    """Return the members with the largest dot products for each query, excluding self-matches."""
    if queries.empty or members.empty:
        return pd.DataFrame(columns=["symbol", "peer", "correlation"])
    query_vectors = np.stack(queries["vector"])
    member_vectors = np.stack(members["vector"])
    top_k = min(peers + 1, len(members))
    member_idx = np.argpartition(query_vectors @ member_vectors.T, -top_k, axis=1)[
        :, -top_k:
    ].ravel()
    query_idx = np.repeat(np.arange(len(queries)), top_k)
    matches = pd.DataFrame(
        {
            "symbol": queries["symbol"].to_numpy()[query_idx],
            "peer": members["symbol"].to_numpy()[member_idx],
            # Recompute per pair so that identical peers tie exactly, regardless of their position in the matrix.
            "correlation": (query_vectors[query_idx] * member_vectors[member_idx])
            .sum(axis=1)
            .clip(-1, 1),
        }
    )
    return matches[matches["symbol"] != matches["peer"]]


def _select_initial_cells(
    boundary_distances: np.ndarray, cell_sizes: np.ndarray, peers: int
) -> np.ndarray:
    """Return a mask of each query's nearest cells, selecting just enough of them to supply `peers` peers."""
    cell_order = np.argsort(boundary_distances, axis=1, kind="stable")
    preceding_counts = cell_sizes[cell_order].cumsum(axis=1) - cell_sizes[cell_order]
    return np.take_along_axis(
        preceding_counts <= peers, cell_order.argsort(axis=1), axis=1
    )


def _build_probes(
    queries: DataFrame, select_cells: Callable[[pd.DataFrame], np.ndarray]
) -> DataFrame:
    """Return (symbol, vector, cell) for each query and each cell in its `select_cells` mask."""

    def add_probe_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                rows = batch.iloc[start : start + _QUERY_BATCH_SIZE]
                yield rows[["symbol", "vector"]].assign(
                    cells=[np.flatnonzero(mask) for mask in select_cells(rows)]
                )

    probe_cells = materialize(
        queries.mapInPandas(
            add_probe_cells, "symbol string, vector array<double>, cells array<int>"
        )
    )
    return probe_cells.select("symbol", "vector", explode("cells").alias("cell"))


def _keep_top_matches(matches: DataFrame, peers: int) -> DataFrame:
    peer_no = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    )
    return matches.withColumn("peer_no", peer_no).where(col("peer_no") <= peers)


def _replicate_to_tiles(
    rows: DataFrame, strip_counts: DataFrame, strip_col: str, other: str
) -> DataFrame:
    """Hash each row into one of its cell's `strip_col` strips and replicate it across the `other` side's strips."""
    return (
        join_lookup(rows, strip_counts, ["cell"], "inner")
        .withColumn(strip_col, pmod(xxhash64("symbol"), col(strip_col)))
        .withColumn(other, explode(sequence(lit(0), col(other) - 1)))
    )


def _strip_count() -> Column:
    return ceil(count("*") / SYMBOLS_PER_TILE)


def _search_cells(probes: DataFrame, members: DataFrame, peers: int) -> DataFrame:
    """Find the top matches for each probe within its cell. Large cells are split into tiles."""
    # One row per cell, with the number of strips on the query side and on the member side.
    strip_counts = probes.groupBy("cell").agg(_strip_count().alias("seeker_strip"))
    strip_counts = strip_counts.join(
        members.groupBy("cell").agg(_strip_count().alias("member_strip")), "cell"
    )
    tile_key = ("cell", "seeker_strip", "member_strip")
    query_tiles = repartition_by_keys(
        _replicate_to_tiles(probes, strip_counts, "seeker_strip", "member_strip"),
        *tile_key,
    ).groupBy(*tile_key)
    member_tiles = repartition_by_keys(
        _replicate_to_tiles(members, strip_counts, "member_strip", "seeker_strip"),
        *tile_key,
    ).groupBy(*tile_key)
    return query_tiles.cogroup(member_tiles).applyInPandas(
        lambda query_pdf, member_pdf: _find_top_matches(query_pdf, member_pdf, peers),
        _MATCH_SCHEMA,
    )


@tidy_scratch
def approx_correlated_peers(
    recent_returns: DataFrame, peers: int = 5, reach: float = 0.35
) -> DataFrame:
    """Find the approximate top `peers` peers of each symbol with non-constant returns. The correlations are exact.

    A cell is probed if its boundary lies within `reach` times the distance to the symbol's farthest initial peer.
    A `reach` of 1 gives full recall. Much smaller values lose little, because in about two dozen dimensions only
    a small component of the distance to a peer is perpendicular to any one boundary: the default gives over 95%
    recall, even on uncorrelated series.
    """
    non_constant = recent_returns.where(array_min("returns") < array_max("returns"))
    series = materialize(
        non_constant.select(
            "symbol",
            vectors.l2_normalize(vectors.mean_center("returns")).alias("vector"),
        )
    )
    num_series = series.count()
    if num_series < 2:
        return create_local_df(
            series.sparkSession,
            [],
            "symbol string, peer_no int, peer string, correlation double",
        )

    # Ties are broken by the smallest symbol, so only the first `peers` + 1 duplicates of a series can be peers.
    duplicate_window = Window.partitionBy(
        transform("vector", lambda x: F.round(x, 9))
    ).orderBy("symbol")
    eligible = series.withColumn("copy_no", row_number().over(duplicate_window)).where(
        col("copy_no") <= peers + 1
    )
    points = materialize(eligible.drop("copy_no")).withColumn(
        "features", array_to_vector("vector")
    )
    model = KMeans(
        k=math.isqrt(num_series) + 1,
        initMode="random",
        maxIter=4,
        seed=1,
        predictionCol="cell",
    ).fit(points)
    centroids = np.stack(model.clusterCenters())
    members = materialize(model.transform(points).drop("features"))
    cell_sizes = np.array(model.summary.clusterSizes[: len(centroids)])

    def select_nearest_cells(queries: pd.DataFrame) -> np.ndarray:
        return _select_initial_cells(
            _compute_boundary_distances(np.stack(queries["vector"]), centroids),
            cell_sizes,
            peers,
        )

    def select_additional_cells(queries: pd.DataFrame) -> np.ndarray:
        boundary_distances = _compute_boundary_distances(
            np.stack(queries["vector"]), centroids
        )
        radii = np.sqrt(2 - 2 * queries["worst"].to_numpy())
        return (boundary_distances < reach * radii[:, None]) & ~_select_initial_cells(
            boundary_distances, cell_sizes, peers
        )

    initial_matches = materialize(
        _keep_top_matches(
            _search_cells(_build_probes(series, select_nearest_cells), members, peers),
            peers,
        ).drop("peer_no")
    )
    second_pass_queries = series.join(
        initial_matches.groupBy("symbol").agg(F.min("correlation").alias("worst")),
        "symbol",
    )
    matches = initial_matches.unionByName(
        _search_cells(
            _build_probes(second_pass_queries, select_additional_cells), members, peers
        )
    ).distinct()
    return _keep_top_matches(matches, peers).select(
        "symbol", "peer_no", "peer", "correlation"
    )
