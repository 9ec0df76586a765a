"""Helpers for processing streams in micro-batches."""

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hearthbook.session import changed_settings
from hearthbook.sources.versions import Table
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize, scratch_scope

# Spark pushes an IN list down to Parquet as individual values up to this threshold, and as a min/max range above it.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_IDS_PER_IN_FILTER = 100
# Maximum number of household IDs to push down to the scan.
MAX_PUSHDOWN_HOUSEHOLDS = 4_000


def process_available(
    stream: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all new or updated rows in the stream to `process_batch`, then stop.

    After an interruption Spark replays the last batch with the same ID, so `process_batch` must be idempotent.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), changed_settings(
            batch.sparkSession, {_IN_FILTER_THRESHOLD_KEY: str(_IDS_PER_IN_FILTER)}
        ):
            process_batch(batch, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{root}/checkpoints/{name}"
    ).start().awaitTermination()


def append_idempotently(
    table: Table, root: str, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to a sharded table with a `batch_id` column, unless an earlier attempt already wrote it.

    Returns all rows for the batch's households, including the new ones. Only those households' shards are read.
    """
    incoming = materialize(rows.withColumn("batch_id", lit(batch_id).cast("bigint")))
    existing = read_household_rows(table, root, incoming)
    if existing.filter(col("batch_id") == batch_id).isEmpty():
        table.merge(root, incoming)
    return existing.filter(col("batch_id") != batch_id).unionByName(incoming)


def read_household_rows(table: Table, root: str, incoming: DataFrame) -> DataFrame:
    """Read a sharded table's rows for the households in `incoming`.

    If the table is sorted by household, predicate pushdown skips most other rows.
    """
    households = incoming.select("household_id").dropna().distinct()
    id_rows = (
        households.limit(MAX_PUSHDOWN_HOUSEHOLDS + 1)
        .selectExpr(table.shard_by, "household_id")
        .collect()
    )
    if 0 < len(id_rows) <= MAX_PUSHDOWN_HOUSEHOLDS:
        by_shard = groupby(sorted(id_rows), itemgetter(0))
        id_lists = {
            shard: ", ".join(str(row.household_id) for row in rows)
            for shard, rows in by_shard
        }
        filters = [
            f"(in_shard = {n} OR in_shard IS NULL) AND household_id IN ({ids})"
            for n, ids in id_lists.items()
        ]
        return table.read_shards_of(root, incoming, where=expr(" OR ".join(filters)))
    return join_lookup(
        table.read_shards_of(root, incoming), households, ["household_id"], "left_semi"
    )
