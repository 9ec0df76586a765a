"""Streaming job for daily prices."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators.prices import latest_close_by_month
from hearthbook.sources.tables import stream_table
from hearthbook.sources.versions import Table
from hearthbook.streaming.batches import process_available
from hearthbook.toolkit.scratch import resolve_output_folder

MONTH_END_CLOSES = Table(
    "month_end_closes",
    "symbol string, month_end date, price_date date, fetched_at timestamp_ntz, close double",
    key=("symbol", "month_end"),
)


def stream_month_end_closes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest close per symbol and month, accepting arbitrarily late rows and corrections.

    The streaming state holds one row per symbol and month, and each batch upserts the affected months.
    """
    root = resolve_output_folder(spark, output_dir)
    monthly_closes = latest_close_by_month(
        stream_table(spark, data_dir, "daily_prices", files_per_batch)
    )
    process_available(
        monthly_closes,
        root,
        MONTH_END_CLOSES.name,
        lambda batch, _: MONTH_END_CLOSES.merge(root, batch),
    )
    return MONTH_END_CLOSES.read(spark, root)
