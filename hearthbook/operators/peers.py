"""Compare spending across households. A category spans nearly all of them, so no group is collected into one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from hearthbook.functions.numbers import safe_percent, total
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY, charges, in_year
from hearthbook.rules import EXPENSE
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import cumulative_counts, exact_median
from hearthbook.toolkit.scratch import materialize

_PEER_GROUP_KEY = ("year", "category")
_PERCENTILES = (50, 90, 99)
# Quantiles have a rank error of at most 0.01%, and distinct counts a relative error of about 0.8%.
_QUANTILE_ACCURACY = 10_000
_LOG2_SKETCH_BUCKETS = 14


def peer_spending_ranks(transactions: DataFrame) -> DataFrame:
    """Compute each household's yearly `spend` per category, with its exact percentile and the exact peer median."""
    yearly_spend = materialize(
        in_year(transactions, EXPENSE)
        .groupBy(*HOUSEHOLD_YEAR_KEY, "category")
        .agg(total(-col("amount")).alias("spend"))
    )
    histogram = yearly_spend.groupBy(*_PEER_GROUP_KEY, "spend").agg(
        count("*").alias("frequency")
    )
    ranks = materialize(cumulative_counts(histogram, _PEER_GROUP_KEY, "spend"))
    medians = ranks.groupBy(*_PEER_GROUP_KEY).agg(
        exact_median("spend").cast("double").alias("peer_median")
    )
    ranked = join_lookup(
        yearly_spend,
        join_lookup(ranks, medians, _PEER_GROUP_KEY),
        [*_PEER_GROUP_KEY, "spend"],
    )
    return ranked.select(
        *yearly_spend.columns,
        col("population").alias("peers"),
        "peer_median",
        safe_percent(col("below"), col("population") - 1, 0.0).alias(
            "spend_percentile"
        ),
    )


def approx_spending_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate percentiles of charge amounts per year and category."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    amount_quantiles = percentile_approx(
        -col("amount").cast("double"), quantiles, _QUANTILE_ACCURACY
    )
    group_stats = (
        charges(transactions)
        .groupBy(*_PEER_GROUP_KEY)
        .agg(count("*").alias("charges"), amount_quantiles.alias("sizes"))
    )
    percentile_cols = [
        get("sizes", index).alias(f"p{percentile}")
        for index, percentile in enumerate(_PERCENTILES)
    ]
    return group_stats.select(*_PEER_GROUP_KEY, "charges", *percentile_cols)


def _hll_sketch(col_name: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so empty strings are not skipped."""
    return hll_sketch_agg(
        when(isnotnull(col_name), xxhash64(col_name)), _LOG2_SKETCH_BUCKETS
    )


def approx_category_reach(transactions: DataFrame) -> DataFrame:
    """Estimate distinct households and descriptions per category, by year and overall (`period` = `all`).

    The yearly sketches are merged for `all`, so the transactions are aggregated only once.
    """
    yearly_sketches = (
        in_year(transactions)
        .groupBy("category", "txn_type", "year")
        .agg(
            count("*").alias("txn_count"),
            _hll_sketch("household_id").alias("households"),
            _hll_sketch("description").alias("descriptions"),
        )
    )
    period_sketches = yearly_sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("households", "descriptions")
    ]
    return period_sketches.groupBy("category", "period", "txn_type").agg(
        F.sum("txn_count").alias("txn_count"), *estimates
    )
