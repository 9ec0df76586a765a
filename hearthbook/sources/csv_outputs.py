"""CSV outputs intended for spreadsheet users: dated holdings snapshots and market statistics."""

import re
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthbook.functions.numbers import (
    QUANTITY,
    finite_or_null,
    coalesce_to_zero,
    plain_number,
)
from hearthbook.operators.holdings import HOLDING_COLUMNS
from hearthbook.operators.positions import backfill_cost_basis, zero_unknown_amounts
from hearthbook.sources.versions import COMPLETE_MARKER, new_version
from hearthbook.toolkit.files import Location, extract_partition_value
from hearthbook.toolkit.frames import create_local_df, run_concurrently, union_by_name
from hearthbook.toolkit.joins import join_lookup

SNAPSHOTS = "holdings_snapshots"
MARKET_STATISTICS = "market_statistics"

# Standard CSV that preserves values exactly. By default Spark escapes with backslashes and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_COLUMNS = ["symbol", "description", "allocation", "account_name", "account_type"]
_RAW_HOLDINGS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'household_id' else 'string'}"
    for name in HOLDING_COLUMNS
)
_HOUSEHOLDS_DIR = "households"
_COMPLETE_MARKER_PATTERN = re.compile(
    rf"(?s)(.*/snapshot_date=(\d{{4}}-\d\d-\d\d)/version=(\d+))/{COMPLETE_MARKER}"
)


def _write_csv(rows: DataFrame, path: str) -> None:
    rows.write.options(**CSV_OPTIONS).csv(path)


def write_holdings(
    holdings: DataFrame, root: str, as_of: date, households: DataFrame | None = None
) -> DataFrame:
    """Write the holdings snapshot for `as_of` and return it as read back. A rerun overwrites only that date.

    `households` lists the households the snapshot covers, to distinguish an empty portfolio from a missing one.
    """
    with new_version(
        holdings.sparkSession, f"{root}/{SNAPSHOTS}/snapshot_date={as_of}"
    ) as folder:
        writes = [
            partial(
                holdings.select(*HOLDING_COLUMNS).write.options(**CSV_OPTIONS).csv,
                folder,
                mode="append",
            )
        ]
        if households is not None:
            writes.append(
                partial(
                    households.select("household_id").write.parquet,
                    f"{folder}/{_HOUSEHOLDS_DIR}",
                )
            )
        run_concurrently(holdings.sparkSession, *writes)
    return _cast_holdings(_read_raw_snapshots(holdings.sparkSession, [folder]))


def _glob_snapshot_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    return Location(
        spark, f"{root}/{SNAPSHOTS}/snapshot_date=*/version=*/{name}"
    ).matches()


def _list_snapshot_folders(spark: SparkSession, root: str) -> dict[date, str]:
    """Map each snapshot date to the folder of its latest committed version."""
    markers = filter(
        None,
        map(
            _COMPLETE_MARKER_PATTERN.fullmatch,
            _glob_snapshot_versions(spark, root, COMPLETE_MARKER),
        ),
    )
    return {
        date.fromisoformat(marker[2]): marker[1]
        for marker in sorted(markers, key=lambda marker: int(marker[3]))
    }


def _with_snapshot_date(scan: DataFrame) -> DataFrame:
    return scan.withColumn(
        "snapshot_date", extract_partition_value("snapshot_date").cast("date")
    )


def read_holdings(spark: SparkSession, root: str, as_of: date = date.max) -> DataFrame:
    """Read the latest snapshot, optionally limited to those on or before `as_of`.

    Snapshots may have been edited manually, so an unparseable market value, quantity or income defaults to 0, and an
    unparseable cost basis falls back to the market value.
    """
    folders = {
        day: folder
        for day, folder in _list_snapshot_folders(spark, root).items()
        if day <= as_of
    }
    if not folders:
        raise FileNotFoundError(f"There is no holdings snapshot in {root}.")
    return _cast_holdings(_read_raw_snapshots(spark, [folders[max(folders)]]))


def get_latest_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Return the latest `snapshot_date` that covers each household. Dates are scanned together, not one at a time."""
    folders = _list_snapshot_folders(spark, root).values()
    manifest_paths = set(_glob_snapshot_versions(spark, root, _HOUSEHOLDS_DIR))
    scans = []
    if active_manifests := [
        path
        for folder in folders
        if (path := f"{folder}/{_HOUSEHOLDS_DIR}") in manifest_paths
    ]:
        scans.append(
            spark.read.schema("household_id bigint").parquet(*active_manifests)
        )
    if folders_without_manifest := [
        folder
        for folder in folders
        if f"{folder}/{_HOUSEHOLDS_DIR}" not in manifest_paths
    ]:
        scans.append(_read_raw_snapshots(spark, folders_without_manifest))
    dates_df = union_by_name(
        create_local_df(spark, [], "household_id bigint, snapshot_date date"),
        *map(_with_snapshot_date, scans),
    )
    return dates_df.groupBy("household_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def read_dated_holdings(root: str, dates_df: DataFrame) -> DataFrame:
    """Read each household's holdings for its date from `get_latest_snapshot_dates`, scanning only those snapshots."""
    spark = dates_df.sparkSession
    # Safe to collect: there is at most one value per day.
    required_dates = {
        day for (day,) in dates_df.select("snapshot_date").distinct().collect()
    }
    folders = [
        folder
        for day, folder in _list_snapshot_folders(spark, root).items()
        if day in required_dates
    ]
    empty_df = create_local_df(spark, [], f"{_RAW_HOLDINGS_SCHEMA}, snapshot_date date")
    raw_df = (
        _with_snapshot_date(_read_raw_snapshots(spark, folders))
        if folders
        else empty_df
    )
    return _cast_holdings(
        join_lookup(raw_df, dates_df, ["household_id", "snapshot_date"], "left_semi")
    )


def _read_raw_snapshots(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(_RAW_HOLDINGS_SCHEMA).csv(folders)


def _cast_holdings(raw_df: DataFrame) -> DataFrame:
    typed_df = raw_df.fillna("", _TEXT_COLUMNS).withColumns(
        {
            "quantity": plain_number("quantity", QUANTITY),
            "market_value": plain_number("market_value"),
            "cost_basis": plain_number("cost_basis"),
            "annual_income": coalesce_to_zero(
                finite_or_null(col("annual_income").try_cast("double")), "double"
            ),
        }
    )
    return backfill_cost_basis(zero_unknown_amounts(typed_df))


def write_market_stats(
    spark: SparkSession, results: Mapping[str, DataFrame], root: str
) -> None:
    """Write each result as CSV to a folder named after it, atomically replacing the previous run's output."""
    with new_version(spark, f"{root}/{MARKET_STATISTICS}") as folder:
        run_concurrently(
            spark,
            *[
                partial(_write_csv, df, f"{folder}/{name}")
                for name, df in results.items()
            ],
        )
