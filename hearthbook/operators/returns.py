"""Monthly returns and return statistics per symbol. Values are not annualised."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    product,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from hearthbook.functions.numbers import finite_or_null, simple_return

RECENT_MONTHS = 24


def _symbol_month_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("month_end")


def monthly_returns(monthly_prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Compute monthly returns from `month_end_prices`. Pass `own_close` to use each symbol's own trading calendar."""
    with_previous = monthly_prices.withColumn(
        "previous", lag(price_col).over(_symbol_month_window())
    )
    return with_previous.select(
        "symbol",
        "month_end",
        simple_return(price_col, "previous").alias("monthly_return"),
    )


def add_cumulative_growth(returns: DataFrame) -> DataFrame:
    """Add `growth`, the cumulative growth of one dollar. It is null for months without a return."""
    compounded = returns.withColumn(
        "growth", product(col("monthly_return") + 1).over(_symbol_month_window())
    )
    return compounded.withColumn(
        "growth", when(isnotnull("monthly_return"), finite_or_null(col("growth")))
    )


def growth_endpoints(
    growth: DataFrame, universe: DataFrame, num_months: int = 2
) -> DataFrame:
    """Return each watched symbol's growth for the panel's first and last `num_months` months, labelled by `edge`."""
    # Safe to collect: at most one row per month of the period.
    panel_months = sorted(
        row.month_end for row in growth.select("month_end").distinct().collect()
    )
    months_by_edge = {
        "first": panel_months[:num_months],
        "last": panel_months[-num_months:],
    }
    edge_structs = [
        struct(lit(edge), lit(month_end))
        for edge, month_ends in months_by_edge.items()
        for month_end in month_ends
    ]
    symbol_months = universe.select(
        "symbol",
        inline(array(*edge_structs).cast("array<struct<edge:string,month_end:date>>")),
    )
    return symbol_months.join(growth, ["symbol", "month_end"], "left").select(
        "symbol", "edge", "month_end", "growth"
    )


def return_statistics(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of returns per watched symbol; null with too few `months`."""
    statistics = returns.groupBy("symbol").agg(
        count("monthly_return").alias("months"),
        finite_or_null(avg("monthly_return")).alias("mean_return"),
        finite_or_null(stddev_samp("monthly_return")).alias("volatility"),
    )
    return universe.join(statistics, "symbol", "left").fillna({"months": 0})


def rolling_volatility(returns: DataFrame, num_months: int = 12) -> DataFrame:
    """Compute mean return and volatility over a trailing `num_months` window; null unless every month has a return."""
    trailing_window = _symbol_month_window().rowsBetween(1 - num_months, 0)
    return_count = count("monthly_return").over(trailing_window)
    return returns.select(
        "symbol",
        "month_end",
        return_count.alias("months"),
        when(
            return_count == num_months, avg("monthly_return").over(trailing_window)
        ).alias("mean_return"),
        when(
            return_count == num_months,
            stddev_samp("monthly_return").over(trailing_window),
        ).alias("volatility"),
    )


def collect_return_series(returns: DataFrame) -> DataFrame:
    """Collect each symbol's monthly returns into a `returns` array, latest first.

    Every symbol's months are contiguous up to the panel's last month, so array indexes align across symbols.
    """
    latest_first = sort_array(
        collect_list(struct("month_end", "monthly_return")), asc=False
    )
    return returns.groupBy("symbol").agg(
        latest_first["monthly_return"].alias("returns")
    )


def recent_returns(returns: DataFrame, num_months: int = RECENT_MONTHS) -> DataFrame:
    """Limit `collect_return_series` to the last `num_months` months, keeping symbols with a return in all of them."""
    trailing_returns = array_compact(F.slice("returns", 1, num_months))
    return (
        collect_return_series(returns)
        .withColumn("returns", trailing_returns)
        .filter(size("returns") == num_months)
    )
