"""Queries on the prices and dividends of the watched symbols, from `start` (inclusive) to `as_of` (exclusive)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.models import (
    clusters,
    factors,
    minimum_variance,
    substitutes,
    valid_covariance,
)
from hearthbook.operators import dividends, pairs, prices, returns
from hearthbook.plans.books import Market
from hearthbook.rules import DEFAULT_AS_OF, HISTORY_START
from hearthbook.toolkit.frames import estimate_num_partitions


def scan_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the price panel: one closing price per watched symbol and trading day."""
    return Market(spark, data_dir, start, as_of).panel


def dividend_adjusted_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Adjust closing prices for subsequent dividends, so that income fund returns are not understated."""
    market = Market(spark, data_dir, start, as_of)
    num_partitions = estimate_num_partitions(market.downloads, market.dividend_payments)
    panel = prices.scan_prices(
        market.downloads.repartition(num_partitions, "symbol"),
        market.universe,
        start,
        as_of,
    )
    return dividends.dividend_adjusted_prices(
        panel, market.dividend_payments, num_partitions
    )


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute daily returns on the panel's shared trading calendar."""
    return prices.daily_returns(Market(spark, data_dir, start, as_of).panel, as_of)


def price_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find date ranges with missing prices, where forward-filled closes flatten a symbol's returns."""
    return prices.price_gaps(Market(spark, data_dir, start, as_of).panel, as_of)


def max_drawdown(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return prices.max_drawdown(Market(spark, data_dir, start, as_of).panel)


def month_end_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each symbol's month-end prices on both the shared trading calendar and its own."""
    return Market(spark, data_dir, start, as_of).month_ends


def monthly_returns(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute monthly returns and cumulative growth."""
    return returns.add_cumulative_growth(Market(spark, data_dir, start, as_of).monthly)


def growth_endpoints(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each symbol's cumulative growth for the panel's first two and last two months."""
    market = Market(spark, data_dir, start, as_of)
    return returns.growth_endpoints(
        returns.add_cumulative_growth(market.monthly), market.universe
    )


def return_statistics(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the mean and volatility of each symbol's monthly returns."""
    market = Market(spark, data_dir, start, as_of)
    return returns.return_statistics(market.monthly, market.universe)


def rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each symbol's mean return and volatility over trailing twelve-month windows."""
    return returns.rolling_volatility(Market(spark, data_dir, start, as_of).monthly)


def return_pair_stats(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute correlation and covariance for each pair of symbols that share a watchlist."""
    return pairs.symmetrize_pairs(Market(spark, data_dir, start, as_of).pair_stats)


def repair_covariance(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each watchlist's nearest positive semidefinite correlation matrix and the resulting covariances."""
    market = Market(spark, data_dir, start, as_of, reused=["monthly", "pair_stats"])
    volatilities = returns.return_statistics(market.monthly, market.universe)
    return valid_covariance.repair_covariance(
        market.watchlists, market.pair_stats, volatilities
    )


def correlation_clusters(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find clusters of highly correlated symbols, which do not diversify each other."""
    market = Market(spark, data_dir, start, as_of)
    return clusters.correlation_clusters(market.pair_stats, market.universe)


def approx_correlated_peers(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by return correlation among all watched symbols."""
    return substitutes.approx_correlated_peers(
        Market(spark, data_dir, start, as_of).recent_returns
    )


def minimum_variance_weights(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the long-only minimum-variance portfolio weights for each watchlist."""
    market = Market(spark, data_dir, start, as_of)
    return minimum_variance.minimum_variance_weights(
        market.watchlists, market.recent_returns
    )


def return_factors(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the top three common return factors and each symbol's exposure to them."""
    return factors.return_factors(Market(spark, data_dir, start, as_of).recent_returns)


def money_weighted_return(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the annualised internal rate of return of holding one share, including dividends."""
    market = Market(spark, data_dir, start, as_of)
    return dividends.money_weighted_return(market.panel, market.dividend_payments)


def prior_year_dividends(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dividends per share that each watched symbol paid in the previous calendar year."""
    market = Market(spark, data_dir)
    return dividends.prior_year_dividends(
        market.dividend_payments, market.universe, as_of
    )
