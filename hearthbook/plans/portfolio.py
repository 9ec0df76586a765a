"""Queries on the loaded broker exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import (
    allocation,
    dividends,
    holdings,
    income,
    lots,
    position_history,
    positions,
    prices,
    splits,
    valuation,
)
from hearthbook.plans.books import Market, PortfolioPipeline
from hearthbook.rules import DEFAULT_AS_OF, PRIMARY, SECONDARY
from hearthbook.sources.inbox import INCOME_REPORT
from hearthbook.sources.tables import read_table
from hearthbook.toolkit.frames import run_concurrently
from hearthbook.toolkit.scratch import materialize


def _load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.merge_price_updates(read_table(spark, data_dir, "daily_prices"))


def _load_position_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_history.position_exports(
        read_table(spark, data_dir, "position_lines")
    )


def conform_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed position lines of every export."""
    pipeline = PortfolioPipeline(spark, data_dir)
    return pipeline.conform(pipeline.table("position_lines"))


def reconcile_position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each primary account's lines with the broker's total to detect missing or double-counted value."""
    return positions.reconcile_position_totals(
        read_table(spark, data_dir, "position_lines")
    )


def income_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each household's latest income report by account and symbol."""
    return PortfolioPipeline(spark, data_dir, sources=[INCOME_REPORT]).account_income


def implied_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's yield per symbol at the primary broker."""
    pipeline = PortfolioPipeline(spark, data_dir, sources=[PRIMARY, INCOME_REPORT])
    return income.implied_yields(
        income.match_income(
            pipeline.conform(pipeline.newest_lines(PRIMARY)), pipeline.account_income
        )
    )


def estimate_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current position line with its reported or imputed annual income."""
    pipeline = PortfolioPipeline(spark, data_dir)
    return income.estimate_income(pipeline.current_positions, pipeline.account_income)


def unmatched_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projected income that is excluded from the holdings because it has no matching position."""
    pipeline = PortfolioPipeline(spark, data_dir, sources=[PRIMARY, INCOME_REPORT])
    return income.unmatched_income(
        pipeline.conform(pipeline.newest_lines(PRIMARY)), pipeline.account_income
    )


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's portfolio value, unrealised gain and projected income."""
    return allocation.portfolio_kpis(PortfolioPipeline(spark, data_dir).holdings)


def allocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each portfolio's allocation and yield by asset class, with a total row."""
    return allocation.allocation_summary(PortfolioPipeline(spark, data_dir).holdings)


def account_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each portfolio by account type and asset class."""
    return allocation.account_type_summary(PortfolioPipeline(spark, data_dir).holdings)


def unmapped_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held symbols that are missing from the allocation map, ranked by descending value."""
    pipeline = PortfolioPipeline(spark, data_dir)
    return holdings.unmapped_symbols(
        pipeline.holdings, pipeline.table("allocation_map")
    )


def audit_cash_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that the secondary broker's broad cash rule misclassifies as cash."""
    pipeline = PortfolioPipeline(spark, data_dir, sources=[SECONDARY])
    lines = pipeline.newest_lines(SECONDARY)
    return valuation.audit_cash_rule(
        lines, pipeline.table("account_filters"), _load_closes(spark, data_dir)
    )


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's reported value on every date with an export from any of its brokers."""
    return position_history.portfolio_value_history(
        conform_positions(spark, data_dir), _load_position_exports(spark, data_dir)
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that were opened, closed, increased or reduced between consecutive exports."""
    exports = materialize(_load_position_exports(spark, data_dir))
    return position_history.position_changes(
        conform_positions(spark, data_dir), exports
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each change in reported value into market movement and net flows, and compute growth net of deposits."""
    exports = materialize(_load_position_exports(spark, data_dir))
    return position_history.portfolio_performance(
        conform_positions(spark, data_dir), exports, _load_closes(spark, data_dir)
    )


def _load_trades(spark: SparkSession, data_dir: str, adjust_splits: bool) -> DataFrame:
    exports = materialize(_load_position_exports(spark, data_dir))
    closes = _load_closes(spark, data_dir)
    split_adjusted = None
    if adjust_splits:
        split_adjusted = materialize(splits.adjust_for_splits(closes))
        closes = splits.to_daily_prices(split_adjusted)
    return lots.infer_trades(
        conform_positions(spark, data_dir), exports, closes, split_adjusted
    )


def realized_gains(
    spark: SparkSession, data_dir: str, adjust_splits: bool = False
) -> DataFrame:
    """Compute the gains realised between exports, using FIFO lot matching."""
    return lots.realized_gains(_load_trades(spark, data_dir, adjust_splits))


def yearly_realized_gains(
    spark: SparkSession, data_dir: str, adjust_splits: bool = False
) -> DataFrame:
    """Aggregate each household's realised gains by year, split into short-term and long-term."""
    return lots.aggregate_gains_by_year(realized_gains(spark, data_dir, adjust_splits))


def open_lots(
    spark: SparkSession, data_dir: str, adjust_splits: bool = False
) -> DataFrame:
    """Return the lots that are still held, which future sales will be matched against."""
    return lots.open_lots(_load_trades(spark, data_dir, adjust_splits))


def wash_sales(
    spark: SparkSession, data_dir: str, adjust_splits: bool = False
) -> DataFrame:
    """Find realised losses that may not be deductible because the symbol was also bought within thirty days."""
    return lots.wash_sales(materialize(_load_trades(spark, data_dir, adjust_splits)))


def daily_portfolio_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's value for every weekday from point-in-time positions and prices."""
    return position_history.daily_portfolio_value(
        conform_positions(spark, data_dir),
        _load_position_exports(spark, data_dir),
        _load_closes(spark, data_dir),
        as_of,
    )


def revalue_holdings(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Revalue each holding at the latest closing price, since an export may be months old."""
    return valuation.revalue_holdings(
        PortfolioPipeline(spark, data_dir).holdings,
        _load_closes(spark, data_dir),
        as_of,
    )


def dividend_income_check(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each security's estimated income with the dividends its shares paid in the prior year."""
    prior_year_payments = dividends.sum_prior_year_payments(
        read_table(spark, data_dir, "dividend_payments"), as_of
    )
    return valuation.dividend_income_check(
        PortfolioPipeline(spark, data_dir).holdings, prior_year_payments
    )


def portfolio_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each portfolio's mean monthly return and volatility over two years, using its current weights."""
    portfolio = PortfolioPipeline(spark, data_dir)
    market = Market(spark, data_dir, as_of=as_of)
    return valuation.portfolio_risk(
        *run_concurrently(
            spark, lambda: portfolio.holdings, lambda: market.recent_returns
        )
    )
