"""Detect stock splits in unadjusted closing prices and adjust for them.

A split is a change point: a persistent level shift in the log close. A rolling median preserves the date of the
shift while filtering out price outliers that last only a day or two. Each symbol has at most one row per day, so
window partitions are bounded by the number of calendar days.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    least,
    lit,
    log,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from hearthbook.toolkit.joins import join_lookup


@dataclass(frozen=True)
class SplitRules:
    """Split detection settings. A split divides the close by one of the `ratios`; a reverse split multiplies it.

    `tolerance` is the maximum log-price deviation allowed for that day's market move. A price level must persist for
    `lasting_closes` closes, so detection needs that many closes before the split and that many from the split date on.
    """

    ratios: tuple[float, ...] = (1.5, 2.0, 3.0, 4.0, 5.0, 10.0)
    tolerance: float = 0.11
    lasting_closes: int = 3


SPLIT_RULES = SplitRules()


def detect_splits(panel: DataFrame, rules: SplitRules = SPLIT_RULES) -> DataFrame:
    """Return the panel's positive closes with a `split_ratio`: the matched ratio on a split date, otherwise 1."""
    date_window = Window.partitionBy("symbol").orderBy("price_date")
    radius = rules.lasting_closes - 1
    sorted_log_closes = sort_array(
        collect_list("level").over(date_window.rowsBetween(-radius, radius))
    )
    median_shift = col("step")
    daily_shift = col("jump")
    # The one-day change is the best estimate of the level shift, unless an outlier falls on that same day.
    shift_size = when(
        F.abs(daily_shift - median_shift) < F.abs(daily_shift) / 3, daily_shift
    ).otherwise(median_shift)
    candidate_ratios = [*rules.ratios, *(1 / ratio for ratio in rules.ratios)]
    ratio_errors = [
        struct(
            F.abs(col("size") - math.log(ratio)).alias("miss"),
            lit(float(ratio)).alias("ratio"),
        )
        for ratio in candidate_ratios
    ]
    split_ratio = when(
        col("nearest.miss") <= rules.tolerance, col("nearest.ratio")
    ).otherwise(1.0)
    return (
        panel.filter(col("close") > 0)
        .withColumn("level", log("close"))
        .withColumn("nearby", sorted_log_closes)
        .withColumn(
            "median", when(size("nearby") == 2 * radius + 1, get("nearby", radius))
        )
        .withColumn("step", lag("median").over(date_window) - col("median"))
        .withColumn("jump", lag("level").over(date_window) - col("level"))
        .withColumn("size", shift_size)
        .withColumn("nearest", least(*ratio_errors))
        .select(
            "symbol",
            "price_date",
            col("close").alias("raw_close"),
            split_ratio.alias("split_ratio"),
        )
    )


def adjust_for_splits(panel: DataFrame, rules: SplitRules = SPLIT_RULES) -> DataFrame:
    """Run `detect_splits` and add `adjusted_close`: `raw_close` divided by the product of all later split ratios."""
    later_dates_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = coalesce(
        product("split_ratio").over(later_dates_window), lit(1.0)
    )
    return detect_splits(panel, rules).withColumn(
        "adjusted_close", try_divide("raw_close", adjustment_factor)
    )


def adjust_quantities_for_splits(
    df: DataFrame, splits: DataFrame, quantity_col: str, quantity_date: Column
) -> DataFrame:
    """Adjust `quantity_col` for all splits of the row's symbol that occur after `quantity_date`.

    `splits` has columns (symbol, price_date, split_ratio). A quantity recorded on a split date is already post-split.
    """
    split_history = sort_array(collect_list(struct("price_date", "split_ratio"))).alias(
        "splits"
    )
    splits_by_symbol = (
        splits.filter(col("split_ratio") != 1).groupBy("symbol").agg(split_history)
    )
    later_splits = F.filter("splits", lambda split: split["price_date"] > quantity_date)
    post_split_shares = aggregate(
        later_splits,
        col(quantity_col).cast("double"),
        lambda acc, split: acc * split["split_ratio"],
    )
    adjusted_quantity = when(
        size(later_splits) > 0,
        post_split_shares.try_cast(df.schema[quantity_col].dataType),
    ).otherwise(col(quantity_col))
    return (
        join_lookup(df, splits_by_symbol, ["symbol"])
        .withColumn(quantity_col, adjusted_quantity)
        .drop("splits")
    )


def to_daily_prices(adjusted_prices: DataFrame) -> DataFrame:
    """Convert adjusted closes to the `daily_prices` schema, for use by any step that reads that table."""
    fetched_at = col("price_date").cast("timestamp_ntz").alias("fetched_at")
    return adjusted_prices.select(
        "symbol", "price_date", col("adjusted_close").alias("close"), fetched_at
    )
