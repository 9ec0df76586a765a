"""Predict a symbol's asset class from its daily returns.

Each class has an index: the mean daily return of its training symbols. A symbol is assigned the class whose index
it is most correlated with.

Every symbol is compared with every index. Labels are free text, so the number of classes can be very large. The
comparison is therefore split into tiles (a block of symbols by a block of indices), and each tile returns only its
best class per symbol.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from hearthbook.models.evaluation import (
    HOLDOUT_PERIOD,
    SUGGEST,
    TEST,
    TRAIN,
    ModelResult,
    accuracy,
    get_majority_label,
)
from hearthbook.operators.holdings import build_allocation_lookup, attach_allocation
from hearthbook.rules import PORTFOLIO_RULES
from hearthbook.toolkit.frames import first_per_key, repartition_by_keys
from hearthbook.toolkit.scratch import materialize, materialize_all
from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of symbols, and of indices, per tile: 13 MB per side for 25 years of daily returns.
SERIES_PER_BLOCK = 256
_MIN_MONTHS = 12
# Larger daily returns are mostly stock splits or bad prices, and would dominate the correlation.
_MAX_DAILY_RETURN = 0.1
# A correlation over this many days is shrunk by half, so that a short overlap cannot rank first by chance.
_SHRINKAGE_DAYS = 20
# A variance below this fraction of its sum of squares has lost too much precision to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
_MATCH_SCHEMA = "symbol string, predicted_allocation string, likeness double"


def _label_symbols(monthly: DataFrame, allocation_map: DataFrame) -> DataFrame:
    month_counts = monthly.groupBy("symbol").agg(
        count("monthly_return").alias("months")
    )
    labelled = attach_allocation(
        month_counts.where(col("months") >= _MIN_MONTHS), allocation_map
    )
    line_numbers = build_allocation_lookup(allocation_map).select("symbol", "line_no")
    split = (
        when(col("allocation") == PORTFOLIO_RULES.default_allocation, SUGGEST)
        .when(col("line_no") % HOLDOUT_PERIOD == 0, TEST)
        .otherwise(TRAIN)
    )
    return labelled.join(line_numbers, "symbol", "left").select(
        "symbol", "allocation", split.alias("split")
    )


def _collect_return_series(moves: DataFrame, owner: str, return_col: str) -> DataFrame:
    """Collect one row per `owner` key, with parallel arrays of dates (`days`) and returns (`moves`)."""
    entries = collect_list(
        struct(unix_date("price_date").alias("days"), col(return_col).alias("moves"))
    )
    collected = moves.groupBy(col(owner).alias("owner")).agg(entries.alias("entries"))
    return collected.select("owner", "entries.days", "entries.moves")


def _align_to_calendar(
    series: pd.DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two series-by-day matrices: median-centred returns and a presence mask. Missing days are 0 in both."""
    values, mask = np.zeros((2, len(series), len(calendar)))
    for row, (days, moves) in enumerate(zip(series["days"], series["moves"])):
        columns = np.searchsorted(calendar, days)
        values[row, columns], mask[row, columns] = moves - np.median(moves), 1
    return values, mask


def _compute_correlations(
    symbols: pd.DataFrame, indices: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol-index pair's correlation over shared days (NaN if either is constant) and shared day count."""
    calendar = np.unique(np.concatenate([*symbols["days"], *indices["days"]]))
    (x, has_x), (y, has_y) = _align_to_calendar(symbols, calendar), _align_to_calendar(
        indices, calendar
    )
    overlap_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_sq_x - sum_x**2 / overlap_days
        scatter_y = sum_sq_y - sum_y**2 / overlap_days
        correlations = (x @ y.T - sum_x * sum_y / overlap_days) / np.sqrt(
            scatter_x * scatter_y
        )
    is_stable = (scatter_x > _CANCELLATION_TOLERANCE * sum_sq_x) & (
        scatter_y > _CANCELLATION_TOLERANCE * sum_sq_y
    )
    correlations[~is_stable] = np.nan
    # The sums cannot distinguish a constant series from a near-constant one, so recompute those pairs individually.
    for row, column in np.argwhere(
        ~is_stable & (overlap_days > 1) & (sum_sq_x > 0) & (sum_sq_y > 0)
    ):
        overlap_mask = has_x[row] * has_y[column] > 0
        pair = np.stack([x[row, overlap_mask], y[column, overlap_mask]])
        if np.ptp(pair, axis=1).all():
            correlations[row, column] = np.corrcoef(pair - pair[:, :1])[0, 1]
    return correlations, overlap_days


def _find_best_class_in_tile(
    symbols: pd.DataFrame, indices: pd.DataFrame
) -> pd.DataFrame:
    """Return each symbol's most similar class in the tile, breaking ties by the smallest label."""
    if symbols.empty or indices.empty:
        return pd.DataFrame(columns=["symbol", "predicted_allocation", "likeness"])
    indices = indices.sort_values("owner")
    correlations, overlap_days = _compute_correlations(symbols, indices)
    similarity = np.nan_to_num(
        (correlations * overlap_days / (overlap_days + _SHRINKAGE_DAYS)).round(9),
        nan=-np.inf,
    )
    matches = pd.DataFrame(
        {
            "symbol": symbols["owner"].to_numpy(),
            "predicted_allocation": indices["owner"].to_numpy()[
                similarity.argmax(axis=1)
            ],
            "likeness": similarity.max(axis=1),
        }
    )
    return matches[np.isfinite(matches["likeness"])]


def _find_closest_classes(moves: DataFrame, indices: DataFrame) -> DataFrame:
    """Return (symbol, predicted_allocation, likeness) for each symbol that has a defined correlation with any index."""
    series_dfs = materialize_all(
        _collect_return_series(moves, "symbol", "move"),
        _collect_return_series(indices, "predicted_allocation", "index_move"),
    )
    tile_key = ("symbol_block", "index_block")
    block_counts = {
        name: df.count() // SERIES_PER_BLOCK + 1
        for name, df in zip(tile_key, series_dfs)
    }

    def group_by_tile(
        series: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        bucketed = series.withColumn(
            block_col, pmod(xxhash64("owner"), lit(block_counts[block_col])).cast("int")
        )
        replicated = bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )
        return repartition_by_keys(replicated, *tile_key).groupBy(*tile_key)

    matches = (
        group_by_tile(series_dfs[0], *tile_key)
        .cogroup(group_by_tile(series_dfs[1], *reversed(tile_key)))
        .applyInPandas(_find_best_class_in_tile, _MATCH_SCHEMA)
    )
    return first_per_key(
        matches, ["symbol"], struct(-col("likeness"), "predicted_allocation")
    )


def learn_symbol_allocations(
    daily: DataFrame, monthly: DataFrame, allocation_map: DataFrame
) -> ModelResult:
    """Predict an asset class from `daily_returns` for every symbol with at least a year of returns."""
    symbols = materialize(_label_symbols(monthly, allocation_map))
    train_df = symbols.where(col("split") == TRAIN)
    clipped_return = greatest(
        least("daily_return", lit(_MAX_DAILY_RETURN)), lit(-_MAX_DAILY_RETURN)
    ).alias("move")
    moves = materialize(
        daily.where(~col("carried") & isnotnull("daily_return")).select(
            "symbol", "price_date", clipped_return
        )
    )
    indices = (
        moves.join(train_df, "symbol")
        .groupBy(col("allocation").alias("predicted_allocation"), "price_date")
        .agg(avg("move").alias("index_move"))
    )
    closest_classes = _find_closest_classes(moves, indices)
    majority_label = get_majority_label(train_df, "allocation")
    prediction = coalesce("predicted_allocation", lit(majority_label)).alias(
        "predicted_allocation"
    )
    predictions = materialize(
        symbols.join(closest_classes, "symbol", "left").select(
            *symbols.columns, prediction
        )
    )
    test_df = predictions.where(col("split") == TEST)
    return ModelResult(
        predictions,
        accuracy(test_df, "allocation", "predicted_allocation", majority_label),
    )
