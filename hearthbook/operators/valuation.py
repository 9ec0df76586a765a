"""Valuation, audit checks and risk metrics for holdings, based on market data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    max_by,
    posexplode_outer,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    try_sum,
    when,
)

from hearthbook.functions.numbers import PER_SHARE, QUANTITY, coalesce_to_zero, total
from hearthbook.functions.text import strip
from hearthbook.operators.holdings import HOLDING_KEY
from hearthbook.operators.positions import conform_positions
from hearthbook.rules import CASH, PORTFOLIO_RULES, PortfolioRules
from hearthbook.toolkit.joins import join_lookup


def revalue_holdings(holdings: DataFrame, closes: DataFrame, as_of: date) -> DataFrame:
    """Mark holdings to market using the latest positive close before `as_of`.

    Cash, holdings without a quantity and symbols without such a close keep their reported value.
    """
    latest_closes = (
        closes.filter(
            (col("price_date") < as_of) & (col("close") > 0) & (col("symbol") != CASH)
        )
        .groupBy("symbol")
        .agg(
            F.max("price_date").alias("price_date"),
            max_by("close", "price_date").alias("close"),
        )
    )
    reported_holdings = holdings.select(*HOLDING_KEY, "quantity", "market_value")
    priced_holdings = join_lookup(
        reported_holdings, latest_closes, ["symbol"], where=col("quantity") != 0
    )
    current_value = coalesce(
        col("quantity") * col("close"), col("market_value").cast("double")
    )
    return priced_holdings.withColumn("current_value", current_value)


def audit_cash_rule(
    lines: DataFrame,
    account_filters: DataFrame,
    closes: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Find symbols that the cash rules classify as CASH even though their price varies, such as `SOXX`."""
    positions = conform_positions(
        lines.withColumn("written", strip("symbol")), account_filters, rules
    )
    classified_as_cash = (
        positions.filter(col("symbol") == CASH)
        .groupBy(col("written").alias("symbol"))
        .agg(
            count_distinct("household_id").alias("households"),
            count("*").alias("line_count"),
            total("market_value").alias("market_value"),
        )
    )
    variable_price_symbols = (
        closes.filter(col("close") > 0)
        .groupBy("symbol")
        .agg((F.min("close") < F.max("close")).alias("moves"))
        .filter("moves")
    )
    return classified_as_cash.join(variable_price_symbols, "symbol", "left_semi")


def dividend_income_check(
    holdings: DataFrame, dividends_per_share: DataFrame
) -> DataFrame:
    """Compare each security's estimated income with its quantity times the per-share dividend `amount`.

    `missed` flags securities that pay dividends but have an estimated income of zero.
    """
    security_totals = (
        holdings.filter(col("symbol") != CASH)
        .groupBy("household_id", "symbol")
        .agg(
            total("quantity", QUANTITY).alias("quantity"),
            F.sum("annual_income").alias("estimated_income"),
        )
    )
    with_dividends = join_lookup(
        security_totals, dividends_per_share.select("symbol", "amount"), ["symbol"]
    )
    per_share = coalesce_to_zero("amount", PER_SHARE)
    history_income = col("quantity").cast("double") * per_share + 0.0
    return with_dividends.select(
        *security_totals.columns,
        per_share.alias("per_share"),
        history_income.alias("history_income"),
        ((col("estimated_income") == 0) & (history_income > 0)).alias("missed"),
    )


def _join_holding_returns(holdings: DataFrame, recent_returns: DataFrame) -> DataFrame:
    """Join each held symbol's `value` to its returns, one row per `month`. Uncovered symbols get one null-return row."""
    symbol_values = holdings.groupBy("household_id", "symbol").agg(
        total("market_value").alias("value")
    )
    is_long_security = (col("value") > 0) & (col("symbol") != CASH)
    with_returns = join_lookup(
        symbol_values, recent_returns, ["symbol"], where=is_long_security
    )
    return with_returns.select(
        "household_id",
        "value",
        posexplode_outer("returns").alias("month", "symbol_return"),
    )


def portfolio_returns(holdings: DataFrame, recent_returns: DataFrame) -> DataFrame:
    """Compute the monthly `returns` underlying `portfolio_risk`, for households with at least one covered symbol.

    Value-weighted returns are summed as decimals so that the result is deterministic regardless of row order.
    """
    weighted_return_sum = try_sum(
        (col("value") * col("symbol_return")).try_cast("decimal(38,12)")
    )
    monthly_returns = (
        _join_holding_returns(holdings, recent_returns)
        .dropna(subset="month")
        .groupBy("household_id", "month")
        .agg((weighted_return_sum.cast("double") / F.sum("value")).alias("earned"))
    )
    latest_first = sort_array(collect_list(struct("month", "earned")))
    return monthly_returns.groupBy("household_id").agg(
        latest_first["earned"].alias("returns")
    )


def portfolio_risk(holdings: DataFrame, recent_returns: DataFrame) -> DataFrame:
    """Compute the mean and volatility of each portfolio's monthly return, holding current weights constant.

    Only long positions in securities present in `recent_returns` are covered. Weighting the return series gives
    the same volatility as the covariance matrix would, without a pairwise self-join of symbols.
    """
    monthly_totals = (
        _join_holding_returns(holdings, recent_returns)
        .groupBy("household_id", "month")
        .agg(
            count("symbol_return").alias("symbols"),
            total(when(isnotnull("symbol_return"), col("value"))).alias("covered"),
            F.sum(col("value") * col("symbol_return")).alias("earned"),
        )
    )
    portfolio_return = try_divide("earned", "covered")
    return monthly_totals.groupBy("household_id").agg(
        F.max("symbols").alias("covered_symbols"),
        F.max("covered").alias("covered_value"),
        avg(portfolio_return).alias("mean_return"),
        stddev_samp(portfolio_return).alias("volatility"),
    )
