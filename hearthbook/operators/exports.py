"""Select, order and match a household's exports. Each export is a full snapshot, so never sum across exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_salted
from hearthbook.toolkit.ranking import add_row_number_per_key


def get_latest_exports(**sources: DataFrame) -> DataFrame:
    """Return one row per household with each source's latest export timestamp, in a column named after the source."""
    timestamp_dfs = [
        lines.select("household_id", "line_no", col("exported_at").alias(name))
        for name, lines in sources.items()
    ]
    latest_timestamps = [F.max(name).alias(name) for name in sources]
    return (
        union_by_name(*timestamp_dfs)
        .groupBy("household_id")
        .agg(*latest_timestamps, count("*").alias("line_count"))
    )


def filter_to_latest_exports(
    lines: DataFrame, latest_exports: DataFrame, source: str
) -> DataFrame:
    """Filter `lines` to the exports that `get_latest_exports` selected for `source`."""
    exports = latest_exports.select(
        "household_id", col(source).alias("exported_at"), "line_count"
    )
    return join_salted(lines, exports, ["household_id", "exported_at"])


def number_exports(
    exports: DataFrame, partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Number the exports in each partition as `export_no`; add `previous_at` (the prior timestamp) and `has_next`."""
    numbered = add_row_number_per_key(exports, partition_cols, order_by, "export_no")
    export_no = col("export_no")
    previous_exports = numbered.select(
        *partition_cols,
        (export_no + 1).alias("export_no"),
        col("exported_at").alias("previous_at")
    )
    next_exports = numbered.select(
        *partition_cols, (export_no - 1).alias("export_no"), lit(True).alias("has_next")
    )
    join_keys = [*partition_cols, "export_no"]
    return (
        numbered.join(previous_exports, join_keys, "left")
        .join(next_exports, join_keys, "left")
        .fillna({"has_next": False})
    )


def align_consecutive_exports(df: DataFrame) -> DataFrame:
    """Give the rows of consecutive exports from `number_exports` a shared `export_no` to group by.

    A row appears under its own `export_no` with `is_later` true if its export has a predecessor, and under
    the next number with `is_later` false if it has a successor.
    """
    exploded = df.withColumn("is_later", explode(lit([True, False])))
    is_later = col("is_later")
    comparable = exploded.filter(
        when(is_later, isnotnull("previous_at")).otherwise(col("has_next"))
    )
    return comparable.withColumn(
        "export_no", col("export_no") + when(is_later, 0).otherwise(1)
    )


def match_income_exports(
    position_exports: DataFrame, income_exports: DataFrame
) -> DataFrame:
    """Add to each position export the timestamp of its household's nearest income report within 24 hours, if any.

    Ties go to the earlier report. Each report is replicated to the previous and next day, so windows
    partitioned by household and day find the nearest report in both directions without a range join.
    """
    export_date = to_date("exported_at")
    reports = income_exports.select(
        "household_id",
        "exported_at",
        col("exported_at").alias("report_at"),
        explode(sequence(date_sub(export_date, 1), date_add(export_date, 1))).alias(
            "day"
        ),
    )
    timeline = union_by_name(
        position_exports.select(
            "household_id", "exported_at", export_date.alias("day")
        ),
        reports,
    )

    def find_nearest_report(order_by: Column) -> Column:
        report_at = last("report_at", ignorenulls=True).over(
            Window.partitionBy("household_id", "day").orderBy(order_by)
        )
        gap = F.abs(report_at - col("exported_at"))
        return when(
            gap <= expr("INTERVAL 24 HOURS"),
            struct(gap.alias("gap"), report_at.alias("at")),
        )

    income_at = least(
        find_nearest_report(asc("exported_at")),
        find_nearest_report(desc("exported_at")),
    )["at"]
    paired = timeline.withColumn("income_at", income_at).filter(isnull("report_at"))
    return paired.select(
        "household_id",
        "exported_at",
        "income_at",
        isnotnull("income_at").alias("paired"),
    )
