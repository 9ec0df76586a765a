"""Exact row numbers, ranks and medians, including for groups that are too large for one task.

Keys must not be null. Group sizes are computed first, so either pass a DataFrame that is cheap to re-read or provide
`sizes`: some or all of the key columns, with a `line_count` that is an approximate upper bound on each group's size.
Sizes affect only performance, never the result.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegralType

from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import is_materialized, materialize

MAX_WINDOW_ROWS = 100_000
MAX_KEYS_IN_FILTER = 1_000
# Buckets per factor of e. Each is about 3% wide, so roughly 2,400 cover the full range of monetary values.
_BUCKETS_PER_LOG_UNIT = 32


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number across all rows. `order` must have no ties.

    Rows are sorted into range partitions and numbered within each. Only one count per partition is
    collected, to offset each partition's numbers by the rows in the preceding partitions.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice int, _shift bigint")
    joined_df = sorted_df.join(broadcast(offsets_df), "_slice")
    return joined_df.select(*df.columns, (col("_place") + col("_shift")).alias(name))


def find_skewed_keys(sizes: DataFrame) -> DataFrame:
    """Return the rows of `sizes` that exceed `MAX_WINDOW_ROWS`. Reading an empty result triggers no further job."""
    skewed_df = sizes.filter(col("line_count") > MAX_WINDOW_ROWS)
    if skewed_df.isEmpty():
        return skewed_df.limit(0)
    return skewed_df if is_materialized(sizes) else materialize(skewed_df)


def _filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on `keys`. A small set of integer keys is also pushed down as a filter so Parquet can skip pages."""
    leading_key = keys.schema[0]
    if isinstance(leading_key.dataType, IntegralType):
        values = [
            value
            for (value,) in keys.select(leading_key.name)
            .limit(MAX_KEYS_IN_FILTER + 1)
            .collect()
        ]
        if len(values) <= MAX_KEYS_IN_FILTER:
            stored = stored.filter(col(leading_key.name).isin(values))
    return join_lookup(stored, keys, keys.columns, "left_semi")


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    regular_func: Callable[[DataFrame], DataFrame],
    skewed_func: Callable[[DataFrame], DataFrame],
    sizes: DataFrame | None,
) -> DataFrame:
    """Apply `regular_func` to groups with up to `MAX_WINDOW_ROWS` rows and `skewed_func` to larger groups."""
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("line_count"))
    skewed_keys = find_skewed_keys(sizes).drop("line_count")
    if skewed_keys.isEmpty():
        return regular_func(df)
    materialized_df = df if is_materialized(df) else materialize(df)
    # `skewed_func` reads its input more than once, so materialize the skewed rows separately first.
    skewed_df = materialize(_filter_by_keys(materialized_df, skewed_keys))
    # Caller-provided sizes are only upper bounds: a year with many lines rarely has many categories or alerts.
    if skewed_df.count() <= MAX_WINDOW_ROWS:
        return regular_func(materialized_df)
    regular_df = join_lookup(
        materialized_df, skewed_keys, skewed_keys.columns, "left_anti"
    )
    return regular_func(regular_df).unionByName(skewed_func(skewed_df))


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key. `order` must have no ties. Skewed keys are sorted across many tasks."""

    def number_with_window(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            name,
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
        )

    def number_with_global_sort(rows: DataFrame) -> DataFrame:
        numbered = add_global_row_number(rows, [*keys, *order], name)
        starts = materialize(numbered.groupBy(*keys).agg(F.min(name).alias("_start")))
        return (
            join_lookup(numbered, starts, keys)
            .withColumn(name, col(name) - col("_start") + 1)
            .drop("_start")
        )

    return _apply_by_group_size(
        df, keys, number_with_window, number_with_global_sort, sizes
    )


def _with_cumulative_sums(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frequency_sum = F.sum("frequency")
    return histogram.withColumns(
        {
            "below": frequency_sum.over(running_window) - col("frequency"),
            "population": frequency_sum.over(full_window),
        }
    )


def cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative counts to a histogram that has one `frequency` row per key and distinct value.

    Adds `below`, the total frequency of the key's smaller values, and `population`, the key's total frequency.
    For skewed keys, counts are accumulated within narrow logarithmic buckets and then across the buckets.
    """

    def accumulate_by_bucket(rows: DataFrame) -> DataFrame:
        number = coalesce(col(value).cast("double"), lit(0.0))
        bucketed = rows.withColumn(
            "_band",
            floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT),
        )
        bucket_keys = [*keys, "_band"]
        bucket_totals = _with_cumulative_sums(
            bucketed.groupBy(*bucket_keys).agg(F.sum("frequency").alias("frequency")),
            keys,
            "_band",
        )
        joined_df = bucketed.join(
            bucket_totals.drop("frequency").toDF(
                *bucket_keys, "_below_band", "_population"
            ),
            bucket_keys,
        )
        below = (col("_below_band") + col("below")).alias("below")
        return _with_cumulative_sums(joined_df, bucket_keys, value).select(
            *rows.columns, below, col("_population").alias("population")
        )

    return _apply_by_group_size(
        histogram,
        keys,
        lambda rows: _with_cumulative_sums(rows, keys, value),
        accumulate_by_bucket,
        sizes,
    )


def exact_median(value: str) -> Column:
    """Return an aggregate over `cumulative_counts` output: the middle value, or the mean of the middle two."""
    twice_cumulative = (col("below") + col("frequency")) * 2
    lower = F.min(when(twice_cumulative >= col("population"), col(value)))
    upper = F.min(when(twice_cumulative > col("population"), col(value)))
    return (lower + upper) / 2
