"""Income and expense aggregations: yearly from the ledger and monthly from the transactions.

Every window here spans the years or months of one household, so partition size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    row_number,
    trunc,
    when,
)

from hearthbook.functions import formats
from hearthbook.functions.dates import month_starts
from hearthbook.functions.numbers import (
    as_money,
    safe_percent,
    safe_ratio,
    null_if_any_null,
    coalesce_to_zero,
    total,
)
from hearthbook.operators.budget import to_budget_amounts
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY, in_year
from hearthbook.rules import EXPENSE, INCOME, YEARS_SHOWN
from hearthbook.toolkit.frames import first_per_key

_TRAILING_MONTHS = 12


def _income_expense_aggregates() -> list[Column]:
    """Return the `income` and `expense` aggregates for amounts that use the ledger's sign convention."""
    return [
        total(when(col("txn_type") == txn_type, col("amount"))).alias(txn_type.lower())
        for txn_type in (INCOME, EXPENSE)
    ]


def _add_savings(df: DataFrame) -> DataFrame:
    net = as_money(col("income") - col("expense"))
    return df.withColumns(
        {"net": net, "savings_rate": safe_percent(net, col("income"), 0.0)}
    )


def ledger_totals(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum `amount` per household, type and year, always from the budget lines, along with any `extra_aggs`."""
    amount = null_if_any_null("amount", total("amount")).alias("amount")
    return ledger.groupBy("household_id", "txn_type", "year").agg(amount, *extra_aggs)


def keep_recent_years(
    df: DataFrame, partition_cols: Sequence[str], num_years: int = YEARS_SHOWN
) -> DataFrame:
    """Keep the latest `num_years` years per partition, ranked by `recency` (1 is the latest).

    The input must be unique by `partition_cols` and year.
    """
    recency = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("year"))
    )
    return df.withColumn("recency", recency).filter(col("recency") <= num_years)


def cash_flow(ledger: DataFrame, num_years: int = YEARS_SHOWN) -> DataFrame:
    """Compute income, expense, net and savings rate for the latest years of the ledger.

    The latest years are selected separately for income and expense. If a year is selected for only one of
    them, the other counts as 0.
    """
    recent_totals = keep_recent_years(
        ledger_totals(ledger), ["household_id", "txn_type"], num_years
    )
    amounts = {
        txn_type: when(col("txn_type") == txn_type, col("amount")).otherwise(0)
        for txn_type in (INCOME, EXPENSE)
    }
    aggs = [
        null_if_any_null(amount, total(amount)).alias(txn_type.lower())
        for txn_type, amount in amounts.items()
    ]
    return _add_savings(recent_totals.groupBy(*HOUSEHOLD_YEAR_KEY).agg(*aggs))


def latest_year_review(yearly_cash_flow: DataFrame) -> DataFrame:
    """Return each household's `cash_flow` row for its latest year."""
    return first_per_key(yearly_cash_flow, ["household_id"], -col("year"))


def cash_flow_series(yearly_cash_flow: DataFrame) -> DataFrame:
    """Unpivot `cash_flow` to long format for charts: one row per household, year and `type`."""
    wide = yearly_cash_flow.select(
        *HOUSEHOLD_YEAR_KEY,
        *[col(name).alias(name.title()) for name in ("income", "expense", "net")],
    )
    return wide.unpivot(list(HOUSEHOLD_YEAR_KEY), None, "type", "amount")


def ledger_by_year(ledger: DataFrame, num_years: int = YEARS_SHOWN) -> DataFrame:
    """Pivot the latest years of each budget line into columns `year_1`, `amount_1` and so on."""
    line_key = ["household_id", "txn_type", "row_no"]
    pivot_aggs = [
        F.max(when(col("recency") == recency, col(name))).alias(f"{name}_{recency}")
        for recency in range(1, num_years + 1)
        for name in ("year", "amount")
    ]
    # Repartition first: most rows pass the filter, so an extra sort before the shuffle is not worth its cost.
    return (
        keep_recent_years(ledger.repartition(*line_key), line_key, num_years)
        .groupBy(*line_key, "budget_line")
        .agg(*pivot_aggs)
    )


def format_cash_flow_page(
    yearly_cash_flow: DataFrame, alert_items: DataFrame
) -> DataFrame:
    """Format `cash_flow` for display and add each year's count of logged alerts by kind."""
    kind_by_column = {
        f"{kind}_alerts": kind for kind in ("unmapped", "others", "abnormal")
    }
    alert_counts = alert_items.groupBy(*HOUSEHOLD_YEAR_KEY).agg(
        *[
            count_if(col("kind") == kind).alias(name)
            for name, kind in kind_by_column.items()
        ]
    )
    formatted = yearly_cash_flow.select(
        *HOUSEHOLD_YEAR_KEY,
        (col("year") == F.max("year").over(Window.partitionBy("household_id"))).alias(
            "is_latest"
        ),
        formats.format_dollars(col("income")).alias("income"),
        formats.format_dollars(col("expense")).alias("expense"),
        formats.format_signed_dollars(col("net")).alias("net"),
        formats.percent(col("savings_rate")).alias("savings_rate"),
    )
    return formatted.join(alert_counts, list(HOUSEHOLD_YEAR_KEY), "left").fillna(
        0, list(kind_by_column)
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute monthly cash flow and the trailing twelve-month savings rate.

    Gaps between a household's first and last active month are filled with zeros.
    """
    active_months = (
        to_budget_amounts(in_year(transactions), "amount")
        .groupBy("household_id", trunc("txn_date", "month").alias("active_month"))
        .agg(*_income_expense_aggregates())
    )
    next_active_month = lead("active_month").over(
        Window.partitionBy("household_id").orderBy("active_month")
    )
    is_active = col("month") == col("active_month")
    all_months = (
        active_months.withColumn(
            "quiet_until", coalesce(date_sub(next_active_month, 1), "active_month")
        )
        .withColumn("month", explode(month_starts("active_month", "quiet_until")))
        .select(
            "household_id",
            "month",
            *[
                coalesce_to_zero(when(is_active, col(name))).alias(name)
                for name in ("income", "expense")
            ],
        )
    )
    trailing_window = (
        Window.partitionBy("household_id")
        .orderBy("month")
        .rowsBetween(1 - _TRAILING_MONTHS, 0)
    )
    trailing_rate = safe_percent(
        F.sum("net").over(trailing_window), F.sum("income").over(trailing_window), 0.0
    )
    return _add_savings(all_months).withColumn("trailing_rate", trailing_rate)


def household_overview(kpis: DataFrame, ledger: DataFrame, year: int) -> DataFrame:
    """Compute portfolio value as a multiple, and portfolio income as a percentage, of the expenses in `year`."""
    expenses = ledger_totals(ledger).filter(
        (col("txn_type") == EXPENSE) & (col("year") == year)
    )
    joined = kpis.select("household_id", "market_value", "annual_income").join(
        expenses.select("household_id", col("amount").alias("expense")),
        "household_id",
        "full",
    )
    return joined.withColumns(
        {
            "years_covered": safe_ratio(col("market_value"), col("expense")),
            "income_cover_pct": safe_percent(col("annual_income"), col("expense")),
        }
    )
