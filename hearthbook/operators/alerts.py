"""Combine the items that need manual review into one ordered alert table per household and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hearthbook.operators.outliers import outlier_sort_order
from hearthbook.operators.transactions import HOUSEHOLD_YEAR_KEY
from hearthbook.rules import UNMAPPED
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.ranking import add_row_number_per_key

_DETAIL_COLUMNS = (
    "txn_type",
    "category",
    "txn_count",
    "amount",
    "txn_date",
    "account",
    "description",
    "reason",
)


def build_alert_feed(
    years: DataFrame,
    unmapped: DataFrame,
    unbudgeted: DataFrame,
    outliers: DataFrame,
    year_sizes: DataFrame,
) -> DataFrame:
    """List unmapped categories, then unbudgeted ones, then abnormal transactions, numbered by `alert_no`.

    Each entry in `years` without alerts gets a placeholder row of kind `none`, to distinguish it from a missing year.
    """
    category_columns = {"amount": col("total"), "topic": struct("txn_type", "category")}
    sections = [
        unmapped.withColumns(
            {"kind": lit("unmapped"), "txn_type": lit(UNMAPPED)}
        ).withColumns(category_columns),
        unbudgeted.withColumn("kind", col("matched_by")).withColumns(category_columns),
        outliers.withColumn("kind", lit("abnormal")),
        years.select(*HOUSEHOLD_YEAR_KEY, lit("none").alias("kind")),
    ]
    combined = union_by_name(
        *[df.withColumn("section", lit(index)) for index, df in enumerate(sections)]
    )
    alerts = combined.select(
        *HOUSEHOLD_YEAR_KEY, "section", "topic", "line_no", "kind", *_DETAIL_COLUMNS
    )
    sort_order = ["section", "topic", *outlier_sort_order()]
    numbered = add_row_number_per_key(
        alerts, HOUSEHOLD_YEAR_KEY, sort_order, "alert_no", year_sizes
    )
    feed = numbered.filter((col("kind") != "none") | (col("alert_no") == 1))
    return feed.select(*HOUSEHOLD_YEAR_KEY, "alert_no", "kind", *_DETAIL_COLUMNS)


def alert_panel(
    households: DataFrame, latest_logs: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each household's alert `items`, with the year of its latest log as `run_label`.

    A household without items gets a placeholder row of kind `none`, with a null label if it also has no log.
    """
    labels = latest_logs.select(
        "household_id", col("year").cast("string").alias("run_label")
    )
    labelled = (
        households.select("household_id")
        .distinct()
        .join(labels, "household_id", "left")
    )
    without_alerts = labelled.join(
        items.select("household_id").distinct(), "household_id", "left_anti"
    )
    panel = union_by_name(
        join_lookup(items, labelled, ["household_id"], "inner"), without_alerts
    ).fillna({"line_no": 0, "kind": "none"})
    return panel.select("household_id", "line_no", "run_label", "kind", "message")
