"""Dividends per share, dividend-adjusted prices and money-weighted returns."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    exp,
    isnotnull,
    last,
    lit,
    log,
    max_by,
    min_by,
    product,
    sequence,
    sort_array,
    struct,
    when,
)

from hearthbook.functions.numbers import PER_SHARE, coalesce_to_zero, total
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup

_DAYS_PER_YEAR = 365
_MAX_NEWTON_STEPS = 60
_RATE_TOLERANCE = 1e-14


def scan_dividends(dividend_payments: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter payments to the symbols in `universe`. Identical rows are separate payments and are not deduplicated."""
    return join_lookup(dividend_payments, universe, ["symbol"], "left_semi")


def sum_prior_year_payments(dividend_payments: DataFrame, as_of: date) -> DataFrame:
    """Count and sum each paying symbol's dividends in the calendar year before `as_of`."""
    prior_year = as_of.year - 1
    return (
        dividend_payments.filter(
            col("ex_date").between(date(prior_year, 1, 1), date(prior_year, 12, 31))
        )
        .groupBy("symbol")
        .agg(
            count("amount").alias("payments"),
            total("amount", PER_SHARE).alias("amount"),
        )
    )


def prior_year_dividends(
    dividend_payments: DataFrame, universe: DataFrame, as_of: date
) -> DataFrame:
    """Return `sum_prior_year_payments` for every symbol in `universe`, with 0 for those that paid nothing."""
    return universe.join(
        sum_prior_year_payments(dividend_payments, as_of), "symbol", "left"
    ).select(
        "symbol",
        coalesce_to_zero("payments", "bigint").alias("payments"),
        coalesce_to_zero("amount", PER_SHARE).alias("amount"),
    )


def dividend_adjusted_prices(
    prices: DataFrame, dividend_payments: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Back-adjust each close for the dividends paid after it, so that price ratios give total returns.

    A payment is assigned to the symbol's first price row on or after its ex-date, and ignored if that is the symbol's
    earliest row. All earlier closes are multiplied by `1 - dividend / previous_close`, using the last positive close
    before that row; a dividend at or above that close is ignored.
    The data is repartitioned by symbol into `num_partitions` if given; otherwise the session's settings apply.
    """
    positive_payments = dividend_payments.filter(col("amount") > 0)
    daily_dividends = positive_payments.groupBy(
        "symbol", col("ex_date").alias("day")
    ).agg(F.sum("amount").alias("amount"))
    next_price_date = F.min("price_date").over(
        Window.partitionBy("symbol").orderBy(desc("day"))
    )
    timeline = union_by_name(
        prices.withColumn("day", col("price_date")), daily_dividends
    )
    aligned = (
        (timeline.repartition(num_partitions, "symbol") if num_partitions else timeline)
        .withColumn("price_date", next_price_date)
        .dropna(subset="price_date")
        .groupBy("symbol", "price_date")
        .agg(F.max("close").alias("close"), F.sum("amount").alias("amount"))
    )
    preceding_window, following_window = (
        Window.partitionBy("symbol")
        .orderBy(sort_order("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for sort_order in (asc, desc)
    )
    previous_close = last(when(col("close") > 0, col("close")), ignorenulls=True).over(
        preceding_window
    )
    dividend = col("dividend")
    factor = col("factor")
    return (
        aligned.withColumn(
            "dividend",
            coalesce_to_zero(
                when(count("*").over(preceding_window) > 0, col("amount")), PER_SHARE
            ),
        )
        .withColumn(
            "ratio", when(dividend < previous_close, 1 - dividend / previous_close)
        )
        .withColumn(
            "factor", coalesce(product("ratio").over(following_window), lit(1.0))
        )
        .select(
            "symbol",
            "price_date",
            "close",
            dividend,
            factor,
            (col("close") * factor).alias("adjusted_close"),
        )
    )


def _newton_step(rate: Column) -> Column:
    """Return the Newton step toward the continuously compounded rate at which `flows` has a present value of 1.

    The cash flows are fractions of the purchase price. The log of the present value is convex and decreasing
    in the rate, so Newton's method converges monotonically from below and never overshoots the root.
    """

    def add_flow(acc: Column, flow: Column) -> Column:
        present_value = flow["share"] * exp(-rate * flow["years"])
        return array(acc[0] + present_value, acc[1] + present_value * flow["years"])

    return aggregate(
        "flows", lit([0.0, 0.0]), add_flow, lambda acc: log(acc[0]) * acc[0] / acc[1]
    )


def _solve_rate(lowest: Column) -> Column:
    """Run Newton's method from the lower bound `lowest`, tracking (rate, previous rate) to detect convergence."""

    def update_rates(rates: Column, _: Column) -> Column:
        next_rates = array(rates[0] + _newton_step(rates[0]), rates[0])
        return when(rates[0] - rates[1] > _RATE_TOLERANCE, next_rates).otherwise(rates)

    steps = sequence(lit(1), lit(_MAX_NEWTON_STEPS))
    return aggregate(steps, array(lowest, lowest - 1), update_rates)[0]


def money_weighted_return(prices: DataFrame, dividend_payments: DataFrame) -> DataFrame:
    """Compute the annual growth factor (1 + IRR) of holding a share from its first close to its last, with dividends.

    Symbols whose positive closes span less than a year are excluded. Dividends are summed per day,
    so the size of a symbol's cash flow array is bounded by the date range.
    """
    holding_periods = (
        prices.filter(col("close") > 0)
        .groupBy("symbol")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            min_by("close", "price_date").alias("paid"),
            max_by("close", "price_date").alias("sold"),
        )
        .filter(datediff("last_date", "first_date") >= _DAYS_PER_YEAR)
    )
    daily_dividends = (
        dividend_payments.filter(col("amount") > 0)
        .groupBy("symbol", "ex_date")
        .agg(F.sum("amount").alias("amount"))
    )

    def build_flow(date_col: str, amount_col: str) -> Column:
        years = datediff(date_col, "first_date") / _DAYS_PER_YEAR
        return struct(
            years.alias("years"), (col(amount_col) / col("paid")).alias("share")
        )

    in_holding_period = (col("ex_date") > col("first_date")) & (
        col("ex_date") <= col("last_date")
    )
    dividend_flows = sort_array(
        collect_list(when(isnotnull("ex_date"), build_flow("ex_date", "amount")))
    )
    sale_flow = build_flow("last_date", "sold")
    cash_flows = (
        join_lookup(
            holding_periods, daily_dividends, ["symbol"], where=in_holding_period
        )
        .groupBy(*holding_periods.columns)
        .agg(
            total("amount", PER_SHARE).alias("dividends"),
            array_append(dividend_flows, sale_flow).alias("flows"),
        )
    )
    annual_factor = exp(
        _solve_rate(lowest=log(sale_flow["share"]) / sale_flow["years"])
    )
    return cash_flows.select(
        "symbol",
        "first_date",
        "last_date",
        "dividends",
        annual_factor.alias("annual_factor"),
    )
