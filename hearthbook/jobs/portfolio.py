"""Build dated holdings snapshots from broker downloads."""

from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from hearthbook.jobs import outputs
from hearthbook.jobs.balance import check_balance
from hearthbook.jobs.status import DONE, get_household_status, write_status
from hearthbook.operators import conservation, holdings, income, positions
from hearthbook.operators.conservation import Audit
from hearthbook.plans.books import PortfolioPipeline
from hearthbook.rules import (
    DEFAULT_AS_OF,
    PORTFOLIO_RULES,
    PRIMARY,
    SECONDARY,
    PortfolioRules,
)
from hearthbook.sources import broker_files, drop_folders, inbox
from hearthbook.sources.csv_outputs import read_holdings, write_holdings
from hearthbook.sources.mapping_files import (
    ALLOCATIONS,
    MAPPING_FILES,
    own_lookup,
    read_mapping,
)
from hearthbook.sources.tables import read_table
from hearthbook.sources.versions import published_together
from hearthbook.toolkit.frames import run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import (
    materialize,
    materialize_all,
    resolve_output_folder,
    scratch_scope,
)


class SyncResult(NamedTuple):
    """The latest broker files, each household's status, and the successful households' holdings and excluded lines."""

    picked: DataFrame
    status: DataFrame
    holdings: DataFrame
    left_out: DataFrame


def files_in_force(files: DataFrame) -> DataFrame:
    """Select each household's sync inputs: the latest broker file of each kind and the allocation mapping file."""
    allocation_files = files.filter(
        col("file_name") == MAPPING_FILES[ALLOCATIONS].file_name
    )
    selected_ids = union_by_name(
        inbox.latest_snapshot(files, inbox.BROKER_KINDS), allocation_files
    ).select("file_id")
    return files.join(selected_ids, "file_id", "left_semi")


def _read_position_lines(files: DataFrame) -> DataFrame:
    return positions.union_positions(
        broker_files.read_sectioned_positions(files).withColumn("broker", lit(PRIMARY)),
        broker_files.read_flat_positions(files).withColumn("broker", lit(SECONDARY)),
    )


def _get_excluded_lines(
    rejected_lines: DataFrame, unmatched_payments: DataFrame
) -> DataFrame:
    value_flow = lit(conservation.VALUE)
    income_flow = lit(conservation.INCOME)
    excluded = rejected_lines.select(
        "household_id",
        value_flow,
        "account_name",
        "symbol",
        "reason",
        lit(1),
        "market_value",
    ).union(
        unmatched_payments.select(
            "household_id",
            income_flow,
            "account_key",
            "symbol",
            lit("no_position"),
            "payments",
            "annual_income",
        )
    )
    return excluded.toDF(*outputs.LEFT_OUT_OF_HOLDINGS.columns)


def sync_files(
    files: DataFrame,
    account_filters: DataFrame,
    allocation_map: DataFrame,
    rules: PortfolioRules = PORTFOLIO_RULES,
    audit: Audit | None = None,
) -> SyncResult:
    """Build holdings from each household's latest broker files, with no fallback to older files if one is invalid.

    Each file is split into lines once, and fields are never parsed for households that fail validation.
    """
    validated_files = broker_files.validate_broker_files(
        inbox.get_latest_files(files, inbox.BROKER_KINDS)
    )
    latest_files, mapping_entries = materialize_all(
        validated_files, read_mapping(files, [ALLOCATIONS])
    )
    status = materialize(
        get_household_status(
            files, latest_files, [PRIMARY, inbox.INCOME_REPORT], [SECONDARY]
        )
    )
    valid_files = join_lookup(
        latest_files,
        status.filter(col("status") != DONE),
        ["household_id"],
        "left_anti",
    )
    store = (audit or Audit()).store
    lines, payments = run_concurrently(
        files.sparkSession,
        lambda: store(
            "position_lines",
            positions.parse_position_lines(_read_position_lines(valid_files), rules),
        ),
        lambda: store(
            "payments",
            income.aggregate_payments(
                broker_files.read_income_report(valid_files), rules
            ),
        ),
    )
    valid_lines, rejected_lines = positions.split_valid_and_rejected(
        lines, account_filters
    )
    holdings_df = holdings.build_holdings(
        valid_lines,
        payments,
        allocation_map,
        own_lookup(mapping_entries, ALLOCATIONS),
        rules,
    )
    return SyncResult(
        latest_files,
        status,
        holdings_df,
        _get_excluded_lines(
            rejected_lines, income.find_unmatched_income(payments, valid_lines)
        ),
    )


def _sync_inbox(
    spark: SparkSession,
    data_dir: str,
    rules: PortfolioRules,
    audit: Audit | None = None,
    drop_dir: str | None = None,
) -> SyncResult:
    load_table = partial(read_table, spark, data_dir)
    files = (
        drop_folders.read_drop_folders(spark, drop_dir, files_in_force)
        if drop_dir
        else load_table("inbox_files")
    )
    return sync_files(
        files, load_table("account_filters"), load_table("allocation_map"), rules, audit
    )


@scratch_scope()
def portfolio_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: PortfolioRules = PORTFOLIO_RULES,
    run_id: str | None = None,
    by_household: bool = False,
    drop_dir: str | None = None,
) -> DataFrame:
    """Build and return the holdings snapshot for `as_of` from the latest downloads in the drop folders.

    Households with a missing or invalid file are skipped, with the reason recorded in the job's status table. Lines
    excluded from the holdings are written to `LEFT_OUT_OF_HOLDINGS`. Nothing is published unless the totals reconcile;
    see `check_balance`. With `drop_dir`, files are read directly from that directory and do not need to be imported.
    """
    root = resolve_output_folder(spark, output_dir)
    audit = Audit(conservation.portfolio_control_totals())
    sync_result = _sync_inbox(spark, data_dir, rules, audit, drop_dir)
    succeeded = sync_result.status.filter(col("status") == DONE)
    # Per-household reconciliation needs a second pass over the results, so materialize them to avoid recomputation.
    track_totals = audit.store if by_household else audit.watch
    with published_together():
        snapshot, _ = run_concurrently(
            spark,
            lambda: write_holdings(
                track_totals("holdings", sync_result.holdings), root, as_of, succeeded
            ),
            lambda: outputs.LEFT_OUT_OF_HOLDINGS.merge(
                root, track_totals("left_out", sync_result.left_out), scope=succeeded
            ),
        )
        run_concurrently(
            spark,
            partial(
                check_balance,
                root,
                "portfolio",
                audit,
                succeeded,
                as_of,
                run_id,
                by_household,
            ),
            partial(
                write_status, root, "portfolio", sync_result.status, snapshot, run_id
            ),
        )
    return snapshot


@scratch_scope()
def build_holdings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Build and return the holdings snapshot for `as_of` from the latest loaded exports.

    Households missing the primary broker's positions or income are skipped and recorded in `INCOMPLETE_HOUSEHOLDS`.
    Nothing is published unless the market value of the holdings reconciles with that of the positions.
    """
    root = outputs.get_loaded_dir(spark, output_dir)
    audit = Audit(conservation.loaded_portfolio_control_totals())
    pipeline = PortfolioPipeline(spark, data_dir, rules, audit=audit)
    with published_together():
        run_concurrently(
            spark,
            partial(
                write_holdings,
                audit.watch("holdings", pipeline.holdings),
                root,
                as_of,
                pipeline.complete_households,
            ),
            partial(
                outputs.INCOMPLETE_HOUSEHOLDS.merge,
                root,
                pipeline.incomplete_households,
                scope=pipeline.newest,
            ),
        )
        check_balance(root, "portfolio", audit, pipeline.complete_households, as_of)
    return read_holdings(spark, root, as_of)


def upsert_holdings(
    root: str, holdings_df: DataFrame, download_times: DataFrame, snapshot_date: date
) -> None:
    """Upsert holdings for each household in both `holdings_df` and `download_times`, unless the stored ones are newer.

    `download_times` gives the `downloaded_at` timestamp of each household's source positions.
    """
    version = struct("downloaded_at", "snapshot_date")
    stored_versions = (
        outputs.HOLDINGS.read(holdings_df.sparkSession, root)
        .groupBy("household_id")
        .agg(F.max(version).alias("stored"))
    )
    candidates = download_times.withColumn("snapshot_date", lit(snapshot_date)).join(
        stored_versions, "household_id", "left"
    )
    households_to_upsert = candidates.filter(
        isnull("stored") | (version >= col("stored"))
    )
    outputs.HOLDINGS.merge(
        root, join_lookup(holdings_df, households_to_upsert, ["household_id"], "inner")
    )


@scratch_scope()
def merge_holdings_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    loaded_as_of: date | None = None,
    rules: PortfolioRules = PORTFOLIO_RULES,
) -> DataFrame:
    """Merge holdings synced from the drop folders into those from the loaded exports, and return the merged table.

    A household's rows are replaced in full, and only by a download at least as recent as its loaded positions. Other
    households keep their rows, dated `loaded_as_of`, which defaults to the first day of the month before `as_of`.
    """
    root = resolve_output_folder(spark, output_dir)
    pipeline = PortfolioPipeline(spark, data_dir, rules)
    loaded_times = pipeline.newest.select(
        "household_id", col(PRIMARY).alias("downloaded_at")
    )
    loaded_date = loaded_as_of or (as_of.replace(day=1) - timedelta(days=1)).replace(
        day=1
    )
    _, sync_result = run_concurrently(
        spark,
        lambda: upsert_holdings(root, pipeline.holdings, loaded_times, loaded_date),
        partial(_sync_inbox, spark, data_dir, rules),
    )
    fresh_files = (
        sync_result.picked.filter(col("kind") == PRIMARY)
        .join(loaded_times, "household_id", "left")
        .filter(isnull("downloaded_at") | (col("modified_at") >= col("downloaded_at")))
    )
    upsert_holdings(
        root,
        sync_result.holdings,
        fresh_files.select("household_id", col("modified_at").alias("downloaded_at")),
        as_of,
    )
    return outputs.HOLDINGS.read(spark, root).drop("downloaded_at")
