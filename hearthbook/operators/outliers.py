"""Detect transactions that are unusually large for their category."""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    greatest,
    lit,
    percentile_approx,
    when,
)

from hearthbook.functions import formats
from hearthbook.functions.numbers import as_money
from hearthbook.operators.transactions import (
    HOUSEHOLD_YEAR_KEY,
    TRANSACTION_DETAIL_COLUMNS,
)
from hearthbook.rules import OUTLIER_RULES, OutlierRules
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import (
    cumulative_counts,
    exact_median,
    add_row_number_per_key,
)

_GROUP_KEY = (*HOUSEHOLD_YEAR_KEY, "category")
# The relative rank error of Spark's quantile sketch is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000


def _filter_checked_types(df: DataFrame, rules: OutlierRules) -> DataFrame:
    return df.filter(col("txn_type").isin(*rules.types))


def _outlier_bound(median: Column, rules: OutlierRules) -> Column:
    median_bound = when(
        col("txn_count") >= rules.min_count, median * lit(rules.multiplier)
    )
    return greatest(median_bound, lit(rules.floor))


def filter_above_floor(
    transactions: DataFrame, rules: OutlierRules = OUTLIER_RULES
) -> DataFrame:
    """Filter to outlier candidates. Two comparisons, unlike `abs`, allow predicate pushdown to the Parquet scan."""
    return _filter_checked_types(transactions, rules).filter(
        (col("amount") > rules.floor) | (col("amount") < -rules.floor)
    )


def _is_large(rules: OutlierRules) -> Column:
    """Return a predicate excluding amounts too small to be outliers or, as a median, raise a bound above the floor."""
    threshold = (Decimal(rules.floor) / max(Decimal(rules.multiplier), 1)).quantize(
        Decimal("0.01"), ROUND_FLOOR
    )
    return (col("amount") > threshold) | (col("amount") < -threshold)


def large_transactions(
    transactions: DataFrame, rules: OutlierRules = OUTLIER_RULES
) -> DataFrame:
    """Filter to the transactions needed at row level. `small_amount_aggregates` is sufficient for the rest."""
    return _filter_checked_types(transactions, rules).filter(_is_large(rules))


def small_amount_aggregates(rules: OutlierRules = OUTLIER_RULES) -> list[Column]:
    """Return aggregate expressions for `monthly_pivot`: the maximum absolute value and count of small amounts."""
    small_abs_amount = when(~_is_large(rules), F.abs("amount"))
    return [
        F.max(small_abs_amount).alias("small_size"),
        count(small_abs_amount).alias("small_count"),
    ]


def compute_outlier_bounds(
    transactions: DataFrame,
    rules: OutlierRules = OUTLIER_RULES,
    year_sizes: DataFrame | None = None,
    pivot: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact outlier `bound` for each household, year and category.

    A median of at most floor / multiplier leaves the bound at the floor, so all absolute amounts up to that value share
    one histogram bin, represented by their maximum. This keeps the result exact and most rows out of the shuffle.

    If `pivot` is given, it must include the `small_amount_aggregates`, and `transactions` must contain only the
    `large_transactions`. Categories with only small amounts are then omitted.
    """
    abs_amount = F.abs("amount")
    amount_bin = when(
        abs_amount * lit(rules.multiplier) > rules.floor, abs_amount
    ).otherwise(Decimal(0))
    histogram = (
        _filter_checked_types(transactions, rules)
        .groupBy(*_GROUP_KEY, amount_bin.alias("bin"))
        .agg(
            F.max(abs_amount).alias("size"),
            count(abs_amount).alias("frequency"),
            count("*").alias("txn_count"),
        )
        .drop("bin")
    )
    if pivot is not None:
        not_all_small = _filter_checked_types(pivot, rules).filter(
            col("small_count") < col("txn_count")
        )
        small_bins = not_all_small.select(
            *_GROUP_KEY, "small_size", "small_count", "txn_count"
        ).toDF(*histogram.columns)
        # The pivot's `txn_count` already includes the large transactions.
        histogram = union_by_name(histogram.drop("txn_count"), small_bins)
    group_stats = (
        cumulative_counts(histogram, _GROUP_KEY, "size", year_sizes)
        .groupBy(*_GROUP_KEY)
        .agg(
            exact_median("size").alias("median"), F.sum("txn_count").alias("txn_count")
        )
    )
    return group_stats.select(
        *_GROUP_KEY, _outlier_bound(col("median"), rules).alias("bound")
    )


def find_abnormal_transactions(
    transactions: DataFrame,
    rules: OutlierRules = OUTLIER_RULES,
    year_sizes: DataFrame | None = None,
    pivot: DataFrame | None = None,
) -> DataFrame:
    """Return the transactions whose absolute amount is strictly above their category's `bound`, with a `reason`.

    `transactions` is read twice. See `compute_outlier_bounds` for how passing `pivot` allows a much smaller input.
    """
    bounds = compute_outlier_bounds(transactions, rules, year_sizes, pivot)
    with_bounds = join_lookup(
        filter_above_floor(transactions, rules), bounds, _GROUP_KEY, "inner"
    )
    reason = format_string(
        '|Amount| exceeds normal range for "%s" (threshold %s)',
        "category",
        formats.format_dollars(col("bound")),
    )
    return with_bounds.filter(F.abs("amount") > col("bound")).select(
        *HOUSEHOLD_YEAR_KEY,
        "line_no",
        "txn_date",
        *TRANSACTION_DETAIL_COLUMNS,
        as_money(col("bound")).alias("bound"),
        reason.alias("reason"),
    )


def outlier_sort_order() -> list[Column]:
    """Return the sort order for outliers: absolute amount descending, then `line_no`."""
    return [F.abs("amount").desc(), col("line_no")]


def rank_outliers(
    outliers: DataFrame, year_sizes: DataFrame | None = None
) -> DataFrame:
    """Rank outliers within each household and year as `outlier_no`, largest absolute amount first."""
    ranked = add_row_number_per_key(
        outliers, HOUSEHOLD_YEAR_KEY, outlier_sort_order(), "outlier_no", year_sizes
    )
    return ranked.select(
        *HOUSEHOLD_YEAR_KEY,
        "line_no",
        "outlier_no",
        "txn_date",
        *TRANSACTION_DETAIL_COLUMNS,
        "bound",
        "reason",
    )


def approx_outlier_bounds(
    transactions: DataFrame, rules: OutlierRules = OUTLIER_RULES
) -> DataFrame:
    """Compute bounds from an approximate median, using one aggregation and constant memory per category."""
    group_stats = (
        _filter_checked_types(transactions, rules)
        .groupBy(*_GROUP_KEY)
        .agg(
            count("*").alias("txn_count"),
            percentile_approx(
                F.abs("amount").cast("double"), 0.5, _MEDIAN_ACCURACY
            ).alias("median_abs"),
        )
    )
    return group_stats.withColumn("bound", _outlier_bound(col("median_abs"), rules))
