"""Compute the nearest valid correlation matrix for each watchlist, and the corresponding covariances.

Pairwise correlations are estimated over different months, so the combined matrix can imply a negative portfolio
variance. It is repaired by alternating projections (Higham, "Computing the nearest correlation matrix", 2002).

Watchlists are repaired in parallel. Each projection needs a full eigendecomposition, so a watchlist's n by n matrix
must fit in a single task. It is shuffled to that task as one array per symbol.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from hearthbook.operators.pairs import PAIR_KEY, symmetrize_pairs, watchlist_pairs
from hearthbook.toolkit.frames import repartition_by_keys
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize
from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def nearest_correlation(matrix: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Return the positive semidefinite matrix with a unit diagonal that is nearest to `matrix` in Frobenius norm.

    Each iteration clips negative eigenvalues to zero and then restores the diagonal. Dykstra's correction ensures
    convergence to the nearest valid matrix rather than just any valid one, and reduces the state to the cumulative
    diagonal shift. Momentum, restarted whenever the update changes direction, saves most of the iterations.
    """
    if np.linalg.eigvalsh(matrix)[0] >= -tolerance:
        return matrix
    shift = np.zeros(len(matrix))
    momentum = 0.0
    residual = np.ones(len(matrix))
    steps_since_restart = 0
    while np.abs(residual).max() > tolerance:
        eigenvalues, eigenvectors = np.linalg.eigh(matrix + np.diag(shift + momentum))
        factors = eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))
        residual = 1 - (factors * factors).sum(axis=1)
        update = momentum + residual
        steps_since_restart = steps_since_restart + 1 if update @ residual > 0 else 0
        shift = shift + update
        momentum = update * steps_since_restart / (steps_since_restart + 3)
    factors /= np.linalg.norm(factors, axis=1, keepdims=True)
    return np.clip(factors @ factors.T, -1, 1)


def _repair_household_matrix(rows: pa.Table) -> pa.Table:
    sorted_rows = rows.sort_by("symbol_a")
    size = sorted_rows.num_rows
    volatility = sorted_rows["volatility"].to_numpy()
    raw_correlation = (
        sorted_rows["raw_correlation"]
        .combine_chunks()
        .flatten()
        .fill_null(0.0)
        .to_numpy()
        .reshape(size, size)
    )
    correlation = nearest_correlation(raw_correlation)
    row_offsets = pa.array(np.arange(size + 1) * size, pa.int32())
    covariance = correlation * np.outer(volatility, volatility)
    for name, matrix in [("correlation", correlation), ("covariance", covariance)]:
        sorted_rows = sorted_rows.append_column(
            name, pa.ListArray.from_arrays(row_offsets, matrix.ravel())
        )
    return sorted_rows


def repair_covariance(
    watchlists: DataFrame, pair_stats: DataFrame, volatilities: DataFrame
) -> DataFrame:
    """Return `raw_correlation` and the repaired `correlation` and `covariance` per household and ordered symbol pair.

    Symbols without a self-correlation (constant or unpriced) are excluded. Missing correlations are treated as 0,
    and a matrix that is already valid is left unchanged. `pair_stats` is read twice.
    """
    has_self_correlation = (col("symbol_a") == col("symbol_b")) & isnotnull(
        "correlation"
    )
    eligible_symbols = pair_stats.filter(has_self_correlation).select(
        col("symbol_a").alias("symbol")
    )
    pairs = watchlist_pairs(
        materialize(join_lookup(watchlists, eligible_symbols, ["symbol"], "left_semi"))
    )
    row_entries = sort_array(collect_list(struct("symbol_b", "correlation")))
    rows = (
        symmetrize_pairs(join_lookup(pairs, pair_stats, PAIR_KEY))
        .groupBy("household_id", "symbol_a")
        .agg(
            row_entries["symbol_b"].alias("symbol_b"),
            row_entries["correlation"].alias("raw_correlation"),
        )
        .transform(
            join_lookup,
            volatilities.select(col("symbol").alias("symbol_a"), "volatility"),
            ["symbol_a"],
        )
    )
    schema = f"{rows.schema.toNullable().toDDL()}, correlation array<double>, covariance array<double>"
    repaired = (
        repartition_by_keys(rows, "household_id")
        .groupBy("household_id")
        .applyInArrow(_repair_household_matrix, schema)
    )
    entries = arrays_zip("symbol_b", "raw_correlation", "correlation", "covariance")
    return repaired.select("household_id", "symbol_a", inline(entries))
