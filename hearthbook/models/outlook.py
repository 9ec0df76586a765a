"""Monte Carlo simulation of how long a portfolio can fund a household's spending, bootstrapping its monthly returns.

All households use the same seeded random draws, so results are reproducible and do not depend on other households or
on how the data is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode_outer

from hearthbook.operators.returns import RECENT_MONTHS
from hearthbook.toolkit.frames import repartition_by_keys
from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def _simulate_balances(
    balance: float, expense: float, returns: list[float], draws: np.ndarray
) -> Iterator[dict[str, float]]:
    """Yield the outcome after each year. `draws` holds indices into `returns`, with shape (years, months, simulations)."""
    balances = np.full(draws.shape[-1], balance)
    growth_factors = 1 + np.array(returns, float)
    for year_draws in draws:
        for month_draws in year_draws:
            balances = np.fmax(balances * growth_factors[month_draws] - expense / 12, 0)
        yield {"survival": (balances > 0).mean(), "median_balance": np.median(balances)}


def portfolio_outlook(
    overview_df: DataFrame,
    portfolio_returns_df: DataFrame,
    years: int = 10,
    num_simulations: int = 4_001,
    seed: int = 0,
) -> DataFrame:
    """Estimate the probability of a positive balance (`survival`) and the `median_balance` per household and `years_ahead`.

    Each month, a return sampled from the portfolio's recent returns is applied and a twelfth of the annual `expense` is
    then withdrawn. A depleted balance stays at 0. Households without returns, market value or spending are excluded.
    With 4,001 simulations, the standard error of each probability is under one percentage point.
    """

    @arrow_udf("array<struct<survival: double, median_balance: double>>")
    def simulate_outcomes(
        balances: pa.Array, expenses: pa.Array, returns: pa.Array
    ) -> pa.Array:
        draws = np.random.default_rng(seed).integers(
            RECENT_MONTHS, size=(years, 12, num_simulations)
        )
        households = zip(
            balances.to_pylist(), expenses.to_pylist(), returns.to_pylist()
        )
        return pa.array(
            [list(_simulate_balances(*household, draws)) for household in households]
        )

    amount_cols = col("market_value"), col("expense")
    eligible_df = overview_df.filter((amount_cols[0] > 0) & (amount_cols[1] > 0)).join(
        portfolio_returns_df, "household_id"
    )
    outcomes = simulate_outcomes(
        *[amount.cast("double") for amount in amount_cols], "returns"
    )
    yearly_df = repartition_by_keys(eligible_df, "household_id").select(
        "*", posexplode_outer(outcomes).alias("year_index", "outcome")
    )
    return yearly_df.select(
        "household_id",
        (col("year_index") + 1).alias("years_ahead"),
        *amount_cols,
        "outcome.*",
    )
