"""Compute market statistics for each household's watchlist."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthbook.jobs.outputs import SPLITS
from hearthbook.operators import dividends, pairs, returns, splits
from hearthbook.plans.books import Market
from hearthbook.rules import DEFAULT_AS_OF, HISTORY_START
from hearthbook.sources.csv_outputs import write_market_stats
from hearthbook.sources.matrix_files import read_matrices, write_matrices
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, resolve_output_folder, tidy_scratch

# Map each output name to its value column.
_SYMBOL_STATISTICS = {"mean": "mean_return", "std": "volatility", "income": "amount"}
_PAIR_STATISTICS = {"corr": "correlation", "cov": "covariance"}


def _compute_symbol_statistics(pipeline: Market) -> DataFrame:
    statistics = returns.return_statistics(pipeline.monthly, pipeline.universe).join(
        dividends.prior_year_dividends(
            pipeline.dividend_payments, pipeline.universe, pipeline.as_of
        ),
        "symbol",
    )
    return join_lookup(pipeline.watchlists.distinct(), statistics, ["symbol"], "inner")


def _unpivot_statistics(df: DataFrame, statistic_columns: dict[str, str]) -> DataFrame:
    value_columns = [
        col(column).cast("double").alias(name)
        for name, column in statistic_columns.items()
    ]
    return df.unpivot(
        ["household_id", *pairs.PAIR_KEY], value_columns, "statistic", "value"
    )


@tidy_scratch
def market_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
    adjust_splits: bool = False,
) -> DataFrame:
    """Write each watchlist's mean, std, corr, cov and income as CSV, and return them in long format.

    A sixth file reports growth in the first two and last two months. Each statistic is computed once and then
    joined to the households that watch its symbols. With `adjust_splits`, closing prices are split-adjusted first.
    """
    pipeline = Market(
        spark, data_dir, start, as_of, adjust_splits, reused=["monthly", "listed_pairs"]
    )
    symbol_stats, pair_stats, growth = run_concurrently(
        spark,
        lambda: materialize(_compute_symbol_statistics(pipeline)),
        lambda: pairs.symmetrize_pairs(
            materialize(
                join_lookup(pipeline.listed_pairs, pipeline.pair_stats, pairs.PAIR_KEY)
            )
        ),
        lambda: returns.growth_endpoints(
            returns.add_cumulative_growth(pipeline.monthly), pipeline.universe
        ),
    )
    output_dfs = {
        **{
            name: symbol_stats.select("household_id", "symbol", column)
            for name, column in _SYMBOL_STATISTICS.items()
        },
        **{
            name: pair_stats.select("household_id", *pairs.PAIR_KEY, column)
            for name, column in _PAIR_STATISTICS.items()
        },
        "growth": growth,
    }
    write_market_stats(spark, output_dfs, resolve_output_folder(spark, output_dir))

    keyed_symbol_stats = symbol_stats.withColumns(
        {"symbol_a": col("symbol"), "symbol_b": lit("")}
    )
    long_df = union_by_name(
        _unpivot_statistics(keyed_symbol_stats, _SYMBOL_STATISTICS),
        _unpivot_statistics(pair_stats, _PAIR_STATISTICS),
    )
    return long_df.select("household_id", "statistic", *pairs.PAIR_KEY, "value")


@tidy_scratch
def write_market_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
    adjust_splits: bool = False,
) -> DataFrame:
    """Write each watchlist's square matrices to `corr.csv` and `cov.csv`, then read back and return their cells."""
    root = resolve_output_folder(spark, output_dir)
    pipeline = Market(
        spark, data_dir, start, as_of, adjust_splits, reused=["listed_pairs"]
    )
    write_matrices(
        pairs.symmetrize_pairs(
            join_lookup(pipeline.listed_pairs, pipeline.pair_stats, pairs.PAIR_KEY)
        ),
        _PAIR_STATISTICS,
        root,
    )
    return read_matrices(spark, root)


def adjust_for_splits(
    root: str, price_panel: DataFrame, rules: splits.SplitRules = splits.SPLIT_RULES
) -> DataFrame:
    """Write the stock splits detected in `price_panel` to `SPLITS`, and return raw and adjusted closing prices."""
    adjusted = materialize(splits.adjust_for_splits(price_panel, rules))
    SPLITS.replace(root, adjusted.filter(col("split_ratio") != 1))
    return adjusted


def split_adjusted_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect and record stock splits for watchlist symbols, and return their split-adjusted closing prices."""
    return adjust_for_splits(
        resolve_output_folder(spark, output_dir),
        Market(spark, data_dir, start, as_of).panel,
    )
