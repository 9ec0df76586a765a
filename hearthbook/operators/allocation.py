"""Summarise portfolio value, asset allocation and yield."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, try_divide, when

from hearthbook.functions import formats
from hearthbook.functions.numbers import as_money, safe_percent, total
from hearthbook.toolkit.frames import union_by_name

TOTAL_ROW_LABEL = "Total Portfolio"
_MEASURE_COLUMNS = ("market_value", "gain", "annual_income")


def _sum_aggregates() -> list[Column]:
    return [
        total("market_value").alias("market_value"),
        total("cost_basis").alias("cost_basis"),
        F.sum("annual_income").alias("annual_income"),
    ]


def _portfolio_yield(otherwise: float | None) -> Column:
    return safe_percent(col("annual_income"), col("market_value"), otherwise)


def _asset_class_yield() -> Column:
    """Compute an asset class's yield. Unlike portfolio yield, it is meaningful for a net short position."""
    return coalesce(
        try_divide(col("annual_income") * 100, "market_value") + 0.0, lit(0.0)
    )


def _share_of_household(measure: str, include_in_total: Column) -> Column:
    """Compute `measure` as a percentage of the household total. The window spans asset classes, not holdings."""
    household_sum = F.sum(when(include_in_total, col(measure))).over(
        Window.partitionBy("household_id")
    )
    return safe_percent(col(measure), household_sum, 0.0)


def add_unrealized_gain(holdings: DataFrame) -> DataFrame:
    """Add `gain`, the market value minus the cost basis."""
    return holdings.withColumn(
        "gain", as_money(col("market_value") - col("cost_basis"))
    )


def portfolio_kpis(holdings: DataFrame) -> DataFrame:
    """Compute each household's value, gain and income. A percentage is null unless its denominator is positive."""
    totals = add_unrealized_gain(
        holdings.groupBy("household_id").agg(*_sum_aggregates())
    )
    return totals.select(
        "household_id",
        "market_value",
        "cost_basis",
        "gain",
        "annual_income",
        safe_percent(col("gain"), col("cost_basis")).alias("gain_pct"),
        _portfolio_yield(otherwise=None).alias("yield_pct"),
    )


def allocation_summary(holdings: DataFrame) -> DataFrame:
    """Return one row per household and asset class with its yield and shares, plus a total row per household."""
    grouped = holdings.groupingSets(
        [["household_id", "allocation"], ["household_id"]], "household_id", "allocation"
    )
    summary = add_unrealized_gain(
        grouped.agg((grouping("allocation") == 1).alias("is_total"), *_sum_aggregates())
    )
    is_total = col("is_total")
    return summary.select(
        "household_id",
        is_total,
        when(is_total, TOTAL_ROW_LABEL)
        .otherwise(col("allocation"))
        .alias("allocation"),
        *_MEASURE_COLUMNS,
        when(is_total, _portfolio_yield(otherwise=0.0))
        .otherwise(_asset_class_yield())
        .alias("yield_pct"),
        when(is_total, 100.0)
        .otherwise(_share_of_household("market_value", ~is_total))
        .alias("weight_pct"),
        when(is_total, 100.0)
        .otherwise(_share_of_household("annual_income", ~is_total))
        .alias("income_pct"),
    )


def allocation_shares(holdings: DataFrame) -> DataFrame:
    """Return each asset class's share of value and income. The total row is excluded to avoid double counting."""
    details = allocation_summary(holdings).filter(~col("is_total"))
    return details.select(
        "household_id",
        "allocation",
        "market_value",
        "annual_income",
        "weight_pct",
        "income_pct",
    )


def account_type_summary(holdings: DataFrame) -> DataFrame:
    """Return one row per household, account type and asset class. Weights are shares of the whole portfolio."""
    keys = ("household_id", "account_type", "allocation")
    return add_unrealized_gain(holdings.groupBy(*keys).agg(*_sum_aggregates())).select(
        *keys,
        *_MEASURE_COLUMNS,
        _asset_class_yield().alias("yield_pct"),
        _share_of_household("market_value", lit(True)).alias("weight_pct"),
    )


def class_totals(holdings: DataFrame) -> DataFrame:
    """Pre-aggregate holdings by account type and asset class. Every summary here accepts the result as `holdings`."""
    return holdings.groupBy("household_id", "account_type", "allocation").agg(
        *_sum_aggregates()
    )


def format_portfolio_page(holdings: DataFrame) -> DataFrame:
    """Format the KPIs and both summaries as display strings, labelled by `section`."""
    metrics = union_by_name(
        portfolio_kpis(holdings).withColumn("section", lit("kpi")),
        allocation_summary(holdings).withColumn(
            "section", when(col("is_total"), "total").otherwise("allocation")
        ),
        account_type_summary(holdings).withColumn("section", lit("account_type")),
    ).fillna({"account_type": "", "allocation": ""})
    gain = col("gain")
    return metrics.select(
        "household_id",
        "section",
        "account_type",
        "allocation",
        formats.format_dollars(col("market_value")).alias("market_value"),
        when(col("section") == "kpi", formats.format_signed_dollars(gain))
        .otherwise(formats.format_dollars(gain))
        .alias("gain"),
        formats.format_dollars(col("annual_income")).alias("annual_income"),
        formats.format_signed_percent(col("gain_pct")).alias("gain_pct"),
        formats.percent(col("yield_pct")).alias("yield_pct"),
        formats.percent(col("weight_pct")).alias("weight_pct"),
    )
