"""Streaming jobs for bank transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc, year

from hearthbook.functions.numbers import total
from hearthbook.operators import outliers, transactions
from hearthbook.operators.transactions import EXPORT_KEY
from hearthbook.rules import OUTLIER_RULES, OutlierRules
from hearthbook.sources.tables import read_table, stream_table
from hearthbook.sources.versions import BY_HOUSEHOLD_BUCKET, Table
from hearthbook.streaming.batches import (
    append_idempotently,
    process_available,
    read_household_rows,
)
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, resolve_output_folder

EXPORT_SUMS = Table(
    "export_sums",
    "household_id bigint, file_name string, exported_at timestamp_ntz, month date, category string, txn_count bigint, "
    "bad_dates bigint, total decimal(18,2), batch_id bigint",
    sort_by=("household_id",),
    shard_by=BY_HOUSEHOLD_BUCKET,
)
MONTHLY_TOTALS = Table(
    "monthly_totals",
    "household_id bigint, month date, category string, txn_type string, txn_count bigint, total decimal(18,2)",
    key=("household_id",),
)
LARGE_TRANSACTIONS = Table(
    "large_transactions",
    "household_id bigint, txn_date date, account string, description string, amount decimal(18,2)",
    sort_by=("household_id",),
    shard_by=BY_HOUSEHOLD_BUCKET,
)


def _sum_by_export(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        *EXPORT_KEY, trunc("txn_date", "month").alias("month"), "category"
    ).agg(
        count("*").alias("txn_count"),
        count_if("bad_date").alias("bad_dates"),
        total("amount").alias("total"),
    )


def _compute_current_totals(
    export_sums: DataFrame, category_types: DataFrame
) -> DataFrame:
    """Revalidate each export using all data received so far, and compute monthly totals for the current exports."""
    line_counts = export_sums.groupBy(
        *EXPORT_KEY, year("month").alias("line_year")
    ).agg(F.sum("txn_count").alias("txn_count"), F.sum("bad_dates").alias("bad_dates"))
    current_exports = materialize(
        transactions.get_current_exports(transactions.infer_target_year(line_counts))
    )
    totals = (
        join_lookup(
            export_sums,
            current_exports.select(*EXPORT_KEY, "year"),
            EXPORT_KEY,
            "inner",
        )
        .filter(year("month") == col("year"))
        .groupBy("household_id", "month", "category")
        .agg(F.sum("txn_count").alias("txn_count"), total("total").alias("total"))
    )
    return transactions.attach_types(totals, category_types)


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly category totals per household. A newer export replaces all data for its year.

    Aggregates are retained for every export, since a late row with an invalid date can make an older export current
    again. Only the households in a batch are recomputed.
    """
    root = resolve_output_folder(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        export_sums = append_idempotently(
            EXPORT_SUMS, root, _sum_by_export(batch), batch_id
        )
        category_types = read_table(batch.sparkSession, data_dir, "category_types")
        MONTHLY_TOTALS.merge(
            root,
            _compute_current_totals(export_sums, category_types),
            scope=export_sums,
        )

    stream = transactions.parse_lines(
        stream_table(spark, data_dir, "bank_transactions", files_per_batch)
    )
    process_available(stream, root, MONTHLY_TOTALS.name, process_batch)
    return MONTHLY_TOTALS.read(spark, root)


def stream_large_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: OutlierRules = OUTLIER_RULES,
) -> DataFrame:
    """Append one alert per expense or income transaction above the outlier floor, deduplicated across exports.

    The stream is stateless. Each batch appends only the transactions not already in the alert table, which
    also makes replays idempotent.
    """
    root = resolve_output_folder(spark, output_dir)
    columns = LARGE_TRANSACTIONS.columns

    def process_batch(batch: DataFrame, _: int) -> None:
        with_types = transactions.attach_types(
            batch, read_table(batch.sparkSession, data_dir, "category_types")
        )
        incoming = materialize(
            outliers.filter_above_floor(with_types, rules)
            .dropna(subset="txn_date")
            .select(columns)
            .distinct()
        )
        existing = read_household_rows(LARGE_TRANSACTIONS, root, incoming)
        join_condition = [incoming[name].eqNullSafe(existing[name]) for name in columns]
        LARGE_TRANSACTIONS.merge(
            root, incoming.join(existing, join_condition, "left_anti")
        )

    stream = transactions.parse_lines(
        stream_table(spark, data_dir, "bank_transactions", files_per_batch)
    )
    process_available(stream, root, LARGE_TRANSACTIONS.name, process_batch)
    return LARGE_TRANSACTIONS.read(spark, root)
