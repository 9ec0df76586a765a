"""Streaming jobs for broker exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthbook.jobs.outputs import HOLDINGS_SCHEMA, STATUS_SCHEMA
from hearthbook.jobs.portfolio import files_in_force, sync_files
from hearthbook.operators.exports import match_income_exports
from hearthbook.operators.positions import filter_by_broker
from hearthbook.rules import PORTFOLIO_RULES, PRIMARY, PortfolioRules
from hearthbook.sources import inbox
from hearthbook.sources.mapping_files import ALLOCATIONS, MAPPING_FILES
from hearthbook.sources.tables import SCHEMAS, read_table, stream_table
from hearthbook.sources.versions import BY_HOUSEHOLD_BUCKET, Table
from hearthbook.streaming.batches import (
    append_idempotently,
    process_available,
    read_household_rows,
)
from hearthbook.toolkit.frames import first_per_key, run_concurrently, union_by_name
from hearthbook.toolkit.scratch import materialize, resolve_output_folder

ACTIVE_FILES = Table(
    "files_in_force",
    SCHEMAS["inbox_files"],
    key=("household_id",),
    sort_by=("household_id",),
    shard_by=BY_HOUSEHOLD_BUCKET,
)
LIVE_HOLDINGS = Table("live_holdings", HOLDINGS_SCHEMA, key=("household_id",))
LIVE_STATUS = Table("live_status", STATUS_SCHEMA, key=("household_id",))
EXPORT_TIMES = Table(
    "export_times",
    "household_id bigint, exported_at timestamp_ntz, kind string, batch_id bigint",
    sort_by=("household_id",),
    shard_by=BY_HOUSEHOLD_BUCKET,
)
DOWNLOAD_PAIRS = Table(
    "download_pairs",
    "household_id bigint, exported_at timestamp_ntz, income_at timestamp_ntz, paired boolean",
    key=("household_id",),
)


def _get_latest_file_states(files: DataFrame) -> DataFrame:
    """Deduplicate a batch of imported files, keeping the most recently imported version of each file."""
    if "import_no" not in files.columns:
        return files
    return first_per_key(files, ["file_id"], -col("import_no")).select(
        *ACTIVE_FILES.columns
    )


def stream_portfolio_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Refresh a household's holdings whenever one of its broker files or its allocation mapping arrives.

    Files are ordered by modification time, not arrival time, so a late-arriving older file has no effect.
    A household whose latest files are incomplete or invalid has no rows, and `LIVE_STATUS` records the reason.
    """
    root = resolve_output_folder(spark, output_dir)

    def process_batch(batch: DataFrame, _: int) -> None:
        read_input = partial(read_table, batch.sparkSession, data_dir)
        incoming = materialize(_get_latest_file_states(batch))
        affected_households = incoming.select("household_id").distinct()
        existing = read_household_rows(ACTIVE_FILES, root, incoming)
        files = materialize(
            files_in_force(
                incoming.unionByName(existing.join(incoming, "file_id", "left_anti"))
            )
        )
        sync_result = sync_files(
            files, read_input("account_filters"), read_input("allocation_map"), rules
        )
        run_concurrently(
            spark,
            partial(ACTIVE_FILES.merge, root, files),
            partial(
                LIVE_HOLDINGS.merge,
                root,
                sync_result.holdings,
                scope=affected_households,
            ),
            partial(LIVE_STATUS.merge, root, sync_result.status),
        )

    files = stream_table(spark, data_dir, "inbox_files", files_per_batch)
    is_relevant = inbox.matches_file_kind(*inbox.BROKER_KINDS) | (
        col("file_name") == MAPPING_FILES[ALLOCATIONS].file_name
    )
    process_available(
        files.filter(is_relevant), root, LIVE_HOLDINGS.name, process_batch
    )
    return LIVE_HOLDINGS.read(spark, root)


def stream_download_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each position export to the income report from the same download session, regardless of arrival order.

    A stream-stream join can neither retract a match when a closer report arrives nor wait without a watermark.
    Instead, export timestamps are stored in a table and matches are recomputed for the households in each batch.
    """
    root = resolve_output_folder(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        export_times = (
            append_idempotently(EXPORT_TIMES, root, batch.distinct(), batch_id)
            .drop("batch_id")
            .distinct()
        )
        exports_by_kind = [
            export_times.filter(col("kind") == kind)
            for kind in (PRIMARY, inbox.INCOME_REPORT)
        ]
        DOWNLOAD_PAIRS.merge(root, match_income_exports(*exports_by_kind))

    sources = {
        PRIMARY: filter_by_broker(
            stream_table(spark, data_dir, "position_lines", files_per_batch), PRIMARY
        ),
        inbox.INCOME_REPORT: stream_table(
            spark, data_dir, "income_lines", files_per_batch
        ),
    }
    streams = [
        lines.select("household_id", "exported_at", lit(kind).alias("kind"))
        for kind, lines in sources.items()
    ]
    process_available(union_by_name(*streams), root, DOWNLOAD_PAIRS.name, process_batch)
    return DOWNLOAD_PAIRS.read(spark, root)
