"""Compute the long-only minimum-variance portfolio for each watchlist.

With X the centred and scaled returns, the covariance matrix is XX' plus a ridge term. The optimal weights are then
proportional to the slacks max(0, 1 - Xy), where y, a vector with one entry per month, minimises

    ridge * |y|^2 + |max(0, 1 - Xy)|^2.

Newton's method solves this in a few steps (Mangasarian, "A finite Newton method for classification", 2002).
Each step needs only a months-by-months matrix summed over the symbols, which avoids forming symbol pairs. Watchlists
are split into blocks that can be aggregated in separate tasks, and all households are updated together in each of
about a dozen iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    pmod,
    transform,
    xxhash64,
)

from hearthbook.functions import vectors
from hearthbook.operators.returns import RECENT_MONTHS
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, tidy_scratch
from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS_PER_BLOCK = 1_024

_TOLERANCE = 1e-9
# Per household: the best `y` so far, its `objective`, the next `trial` point and whether it has converged (`settled`).
_SOLVER_STATE_SCHEMA = "household_id bigint, y array<double>, objective double, trial array<double>, settled boolean"


def _compute_moments(deviations: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute [X 1]'[X 1] over the active set, i.e. the symbols with positive slack."""
    active = deviations[deviations @ y < 1]
    augmented = np.column_stack([active, np.ones(len(active))])
    return augmented.T @ augmented


def _compute_block_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = zip(batch.pop("deviations"), batch["trial"])
        yield batch.assign(
            moments=[
                _compute_moments(flattened.reshape(-1, len(y)), y).ravel()
                for flattened, y in pairs
            ]
        )


def _take_newton_step(blocks: pa.Table, ridge: float) -> pa.Table:
    """Update one household's solver state: take a Newton step if the trial lowered the objective, else halve the step."""
    state_table = blocks.drop_columns("moments")
    (state,) = state_table.slice(0, 1).to_pylist()
    y = np.array(state["y"])
    trial = np.array(state["trial"])
    moments = np.sum(blocks["moments"].to_numpy()).reshape(len(y) + 1, -1)
    slack_coefficients = np.append(-trial, 1.0)
    objective = (
        ridge * trial @ trial + slack_coefficients @ moments @ slack_coefficients
    )
    if objective < state["objective"]:
        state["objective"], y = objective, trial
        trial = np.linalg.solve(
            moments[:-1, :-1] + ridge * np.eye(len(y)), moments[:-1, -1]
        )
    else:
        trial = (y + trial) / 2
    converged = not np.linalg.norm(trial - y) > _TOLERANCE * max(np.linalg.norm(y), 1)
    return pa.Table.from_pylist(
        [state | {"y": y, "trial": trial, "settled": converged}], state_table.schema
    )


def _minimise_objective(rows: DataFrame, months: int, ridge: float) -> DataFrame:
    """Solve for each household's optimal `y`. Each iteration evaluates one trial point per unconverged household."""
    block_counts_df = rows.groupBy("household_id").agg(
        ceil(count("*") / SYMBOLS_PER_BLOCK).alias("blocks")
    )
    blocks_df = materialize(
        join_lookup(rows, block_counts_df, ["household_id"])
        .groupBy("household_id", pmod(xxhash64("symbol"), col("blocks")).alias("block"))
        .agg(flatten(collect_list("deviations")).alias("deviations"))
    )
    zero_vector = array_repeat(lit(0.0), months)
    initial_state = {
        "y": zero_vector,
        "objective": lit(math.inf),
        "trial": zero_vector,
        "settled": lit(False),
    }
    state_df = blocks_df.select("household_id").distinct().withColumns(initial_state)
    while not (unconverged_df := state_df.where(~col("settled"))).isEmpty():
        pending_blocks_df = join_lookup(
            blocks_df, unconverged_df, ["household_id"], "inner"
        ).select(*state_df.columns, "deviations")
        moments_by_household = pending_blocks_df.mapInPandas(
            _compute_block_moments, f"{_SOLVER_STATE_SCHEMA}, moments array<double>"
        ).groupBy("household_id")
        updated_state_df = moments_by_household.applyInArrow(
            lambda blocks: _take_newton_step(blocks, ridge), _SOLVER_STATE_SCHEMA
        )
        state_df = materialize(state_df.where("settled").unionByName(updated_state_df))
    return state_df.select("household_id", "y")


@tidy_scratch
def minimum_variance_weights(
    watchlists: DataFrame,
    recent_returns: DataFrame,
    ridge: float = 1e-4,
    months: int = RECENT_MONTHS,
) -> DataFrame:
    """Return the `weight` of each watchlist symbol with complete recent returns, and the portfolio's `min_variance`.

    `ridge` is added to every symbol's variance, which makes the solution unique.
    """
    scaled_deviations = transform(
        vectors.mean_center("returns"),
        lambda deviation: deviation / math.sqrt(months - 1),
    )
    deviations_df = recent_returns.select(
        "symbol", scaled_deviations.alias("deviations")
    )
    watched_df = materialize(
        join_lookup(watchlists.distinct(), deviations_df, ["symbol"], "inner")
    )
    slack = greatest(1 - vectors.dot("deviations", "y"), lit(0.0)).alias("slack")
    slacks_df = join_lookup(
        watched_df, _minimise_objective(watched_df, months, ridge), ["household_id"]
    ).select("household_id", "symbol", slack)
    totals_df = slacks_df.groupBy("household_id").agg(F.sum("slack").alias("all_slack"))
    return join_lookup(slacks_df, totals_df, ["household_id"]).select(
        "household_id",
        "symbol",
        (col("slack") / col("all_slack")).alias("weight"),
        (ridge / col("all_slack")).alias("min_variance"),
    )
