"""Anomaly scoring of each transaction against its household's other transactions.

The median rule detects only large amounts. This score also detects an unfamiliar payee, a bill on an unusual
day, and an amount that is small but atypical for its payee. Each of the three components is a surprisal in nats,
computed from leave-one-out statistics so that a transaction does not affect its own baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    dayofmonth,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    struct,
    try_divide,
    when,
)

from hearthbook.functions.text import payee
from hearthbook.operators.transactions import EXPORT_KEY, HOUSEHOLD_YEAR_KEY, in_year
from hearthbook.toolkit.joins import join_lookup, join_salted
from hearthbook.toolkit.scratch import materialize

SCORE_THRESHOLDS = (2, 3, 4, 5, 6, 8, 10, 15)
UNUSUAL = "unusual"

_DAYS_PER_MONTH_BUCKET = 8
_NUM_MONTH_BUCKETS = 4
_BUCKET_COUNT_COLUMNS = [f"part_{bucket}" for bucket in range(_NUM_MONTH_BUCKETS)]
_SIZE_STAT_COLUMNS = ["sized", "size_sum", "size_squares"]
# Number of pseudo-observations that shrink a payee's variance towards its category's, as payees have few samples.
_PRIOR_WEIGHT = 1.0
# Variances are on the log scale. The floor keeps a small price increase on a fixed bill from looking extreme.
_PRIOR_VARIANCE = 1.0
_MIN_VARIANCE = 0.01
# Amounts are modelled with a heavy-tailed Student's t distribution with this many degrees of freedom.
_T_DEGREES_OF_FREEDOM = 6


def _aggregate_group_stats(features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return features_df.groupBy(*keys).agg(
        F.count("*").alias("seen"),
        F.count("size").alias("sized"),
        F.sum("size").alias("size_sum"),
        F.sum(col("size") ** 2).alias("size_squares"),
        *[
            count_if(col("part") == bucket).alias(name)
            for bucket, name in enumerate(_BUCKET_COUNT_COLUMNS)
        ],
    )


def _leave_one_out_stats(prefix: str) -> tuple[Column, Column, Column]:
    """Return the count, mean and sum of squared deviations of a group's `size` values, excluding the current row."""
    count, total, sum_squares = (
        col(prefix + name) - col("size") ** power
        for power, name in enumerate(_SIZE_STAT_COLUMNS)
    )
    mean = try_divide(total, count)
    return count, mean, greatest(sum_squares - total * mean, lit(0.0))


def _amount_anomaly_score() -> Column:
    category_count, category_mean, category_sum_sq_dev = _leave_one_out_stats(
        "category_"
    )
    category_variance = (category_sum_sq_dev + _PRIOR_WEIGHT * _PRIOR_VARIANCE) / (
        category_count + _PRIOR_WEIGHT
    )
    payee_count, payee_mean, payee_sum_sq_dev = _leave_one_out_stats("")
    variance = (payee_sum_sq_dev + _PRIOR_WEIGHT * category_variance) / (
        greatest(payee_count - 1, lit(0)) + _PRIOR_WEIGHT
    )
    squared_z = (col("size") - coalesce(payee_mean, category_mean)) ** 2 / (
        variance + _MIN_VARIANCE
    )
    return coalesce(
        (_T_DEGREES_OF_FREEDOM + 1) / 2 * log1p(squared_z / _T_DEGREES_OF_FREEDOM),
        lit(0.0),
    )


def _payee_anomaly_score() -> Column:
    """Score a one-off payee by how rare one-off payees are in its category. Repeat payees score 0."""
    one_off_rate = col("category_one_offs") / col("category_seen")
    return when(col("seen") == 1, log(1 / one_off_rate)).otherwise(0.0)


def _timing_anomaly_score() -> Column:
    """Return the log ratio of the payee's count in its most frequent day-of-month bucket to that in the row's bucket."""
    bucket_counts = array(*_BUCKET_COUNT_COLUMNS)
    return log(array_max(bucket_counts) / get(bucket_counts, "part"))


def compute_anomaly_scores(tagged_df: DataFrame) -> DataFrame:
    """Compute a non-negative `score`, its three components and the `main_reason` for each transaction dated in its year."""
    amount = col("amount").cast("double")
    features_df = in_year(tagged_df).withColumns(
        {
            "payee": coalesce(payee("description"), lit("")),
            "size": log1p(F.abs(amount)),
            "part": floor((dayofmonth("txn_date") - 1) / _DAYS_PER_MONTH_BUCKET).cast(
                "int"
            ),
        }
    )
    category_key = ["household_id", "category"]
    payee_stats_df = materialize(
        _aggregate_group_stats(features_df, [*category_key, "payee"])
    )
    category_stats_df = payee_stats_df.groupBy(*category_key).agg(
        count_if(col("seen") == 1).alias("category_one_offs"),
        *[
            F.sum(name).alias(f"category_{name}")
            for name in ("seen", *_SIZE_STAT_COLUMNS)
        ],
    )
    enriched_df = join_lookup(
        features_df,
        join_lookup(payee_stats_df, category_stats_df, category_key, "inner"),
        [*category_key, "payee"],
        "inner",
    )
    components = {
        "amount": _amount_anomaly_score(),
        "payee": _payee_anomaly_score(),
        "timing": _timing_anomaly_score(),
    }
    scored_df = enriched_df.withColumns(
        {
            f"{name}_score": F.round(component, 6)
            for name, component in components.items()
        }
    )
    scores = [col(f"{name}_score") for name in components]
    reason_candidates = [
        when((score > 0) & (score == greatest(*scores)), name)
        for name, score in zip(components, scores)
    ]
    return scored_df.select(
        *HOUSEHOLD_YEAR_KEY,
        "line_no",
        "txn_date",
        "description",
        "category",
        "amount",
        *scores,
        sum(scores).alias("score"),
        coalesce(*reason_candidates).alias("main_reason"),
    )


def get_latest_verdicts(
    reviews_df: DataFrame, current_exports_df: DataFrame
) -> DataFrame:
    """Return `is_unusual` for each reviewed line of the current exports, based on its latest non-null verdict."""
    reviews_by_line = reviews_df.dropna(subset="verdict").groupBy(
        *EXPORT_KEY, "line_no"
    )
    verdicts_df = reviews_by_line.agg(
        (max_by("verdict", "reviewed_at") == UNUSUAL).alias("is_unusual")
    )
    return join_salted(verdicts_df, current_exports_df, EXPORT_KEY).select(
        *HOUSEHOLD_YEAR_KEY, "line_no", "is_unusual"
    )


def compare_alert_rules(
    verdicts_df: DataFrame,
    abnormal_df: DataFrame,
    scored_df: DataFrame,
    thresholds: Sequence[float] = SCORE_THRESHOLDS,
) -> DataFrame:
    """Evaluate the median rule and each score threshold against the review verdicts on the scored lines.

    For each rule, count the `reviewed` lines, those the rule `flagged`, and the flagged lines that households
    `confirmed`. Users choose what to review, so `precision` and `recall` are subject to selection bias: they compare
    the rules fairly but do not generalise to all transactions.
    """
    line_key = [*HOUSEHOLD_YEAR_KEY, "line_no"]
    median_flags_df = abnormal_df.select(*line_key, lit(True).alias("is_abnormal"))
    labeled_df = verdicts_df.join(scored_df.select(*line_key, "score"), line_key).join(
        median_flags_df, line_key, "left"
    )

    def build_rule(method: str, threshold: float | None, is_flagged: Column) -> Column:
        threshold_col = lit(threshold).cast("double")
        return struct(
            lit(method).alias("method"),
            threshold_col.alias("threshold"),
            is_flagged.alias("flags"),
        )

    rules = [build_rule("median", None, isnotnull("is_abnormal"))]
    rules += [
        build_rule("score", threshold, col("score") >= threshold)
        for threshold in thresholds
    ]
    flagged_count = count_if("flags")
    confirmed_count = count_if(col("flags") & col("is_unusual"))
    return (
        labeled_df.select("is_unusual", inline(array(*rules)))
        .groupBy("method", "threshold")
        .agg(
            F.count("*").alias("reviewed"),
            flagged_count.alias("flagged"),
            confirmed_count.alias("confirmed"),
            try_divide(confirmed_count, flagged_count).alias("precision"),
            try_divide(confirmed_count, count_if("is_unusual")).alias("recall"),
        )
    )
