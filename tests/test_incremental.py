"""Tests that incremental imports, merges and refreshes process only new data and leave the rest unchanged."""

import os
import re
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path

import pytest

from hearthbook.jobs import loading, outputs, pages
from hearthbook.jobs.portfolio import portfolio_sync
from hearthbook.sources.tables import IMPORTED_FILES
from hearthbook.streaming import portfolio, transactions
from hearthbook.streaming.batches import read_household_rows
from tests import household
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    run_sql_definition,
    fail_after_merge,
    watching_actions,
    write_tables,
)

HOUSEHOLDS = range(1, 9)


def get_scanned_files(run_job):
    """Return the files scanned after partition pruning. `inputFiles` would also include the pruned files."""
    files = set()

    def to_list(scala_seq):
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    def record_scans(df):
        for scan in to_list(df._jdf.queryExecution().sparkPlan().collectLeaves()):
            if scan.getClass().getSimpleName() == "FileSourceScanExec":
                partitions = (
                    scan.relation()
                    .location()
                    .listFiles(scan.partitionFilters(), scan.dataFilters())
                )
                files.update(
                    file.getPath().toString()
                    for part in to_list(partitions)
                    for file in to_list(part.files())
                )

    with watching_actions(record_scans):
        run_job()
    return files


def extract_shard_ids(paths):
    return {shard for path in paths for shard in re.findall(r"shard=(\d+)", str(path))}


def drop(base_dir, name, text, day):
    path = base_dir / "drop" / "household_id=1" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (0, (day - 1) * 86_400))


def test_reimport_loads_only_new_and_changed_files(spark, tmp_path):
    def run_import():
        return loading.import_drop_folders(
            spark, str(tmp_path), f"{tmp_path}/drop"
        ).drop("household_id")

    initial_files = {
        "transactions é.csv": "﻿a",
        ".hidden": "",
        "_longer": "b",
        "touched 100%": "c",
    }
    for name, text in initial_files.items():
        drop(tmp_path, name, text, day=1)
    with fail_after_merge(IMPORTED_FILES), pytest.raises(Stopped):
        run_import()

    updates = [
        ("_longer", "bb", 1, "changed"),
        ("touched 100%", "c", 2, "changed"),
        ("transactions.csv", "", 2, "added"),
    ]
    for name, text, day, _ in updates:
        drop(tmp_path, name, text, day)
    files = [
        *updates,
        (".hidden", "", 1, "kept"),
        ("transactions é.csv", "﻿a", 1, "kept"),
    ]
    expected = [
        (
            name,
            datetime(1970, 1, day),
            len(text.encode()),
            sha256(text.encode()).hexdigest(),
            outcome,
            outcome == "added",
        )
        for name, text, day, outcome in files
    ]
    assert_same_rows(run_import(), expected)
    assert spark.read.parquet(f"{tmp_path}/imported_files/version=2/rows").count() == 3
    assert (
        collect_rows(run_import(), "outcome") == [("kept",)] * 5
        and not (tmp_path / "imported_files/version=3").exists()
    )


def test_incomplete_download_blocks_sync_until_reimported(spark, tmp_path, out):
    data_dir = str(tmp_path)
    latest_file = "All-Accounts-Positions-2026-04-30.csv"
    for kind in ("primary", "income"):
        drop(tmp_path, *household.DOWNLOADS[kind], day=1)
    drop(tmp_path, latest_file, "", day=3)
    loading.import_drop_folders(spark, data_dir, f"{data_dir}/drop")
    assert portfolio_sync(spark, data_dir, out).isEmpty()
    assert collect_rows(
        outputs.JOB_STATUS["portfolio"].read(spark, out), "status", "reason"
    ) == [("invalid_input", "empty")]

    # The completed download has an earlier mtime than its placeholder, and the stream gets both in one micro-batch.
    for symbol in ("NEW", "NEWER"):
        drop(tmp_path, latest_file, household.POSITIONS.replace("BBB", symbol), day=2)
        loading.import_drop_folders(spark, data_dir, f"{data_dir}/drop")
        assert collect_rows(
            portfolio.stream_portfolio_sync(spark, data_dir, out).filter(
                "quantity < 0"
            ),
            "symbol",
        ) == [(symbol,)]
    assert collect_rows(
        portfolio_sync(spark, data_dir, out).filter("quantity < 0"), "symbol"
    ) == [("NEWER",)]


def test_failed_sync_keeps_previous_snapshot_and_emptied_portfolio_shows_zero(
    spark, tmp_path, out
):
    initial_files = [
        file
        for household_id in (1, 2, 3)
        for file in household.drop_folder(household_id, only=["primary", "income"])
    ]
    portfolio_sync(
        spark,
        write_tables(tmp_path / "first", inbox_files=initial_files),
        out,
        date(2026, 4, 1),
    )
    lines = household.POSITIONS.splitlines()
    updates = {1: "", 2: "\n".join(lines[:4]), 3: "\n".join(lines[:5])}
    new_files = [
        household.drop_folder(household_id, 2, ["primary"], primary=text)[0]
        for household_id, text in updates.items()
    ]
    data_dir = write_tables(
        tmp_path / "later",
        inbox_files=initial_files + new_files,
        **household.build_reference_tables(4),
    )
    portfolio_sync(spark, data_dir, out, date(2026, 4, 2))

    no_ledger = (None,) * 6
    expected = [
        (1, date(2026, 4, 1), 25_500, 12_000, 705, *no_ledger),
        (2, date(2026, 4, 2), 0, 0, 0, *no_ledger),
        (3, date(2026, 4, 2), 10_000, 2_000, 200, *no_ledger),
        (4, None, None, None, None, "input", 2025, 10_000, 8_000, 2_000, 20),
    ]
    assert_same_rows(pages.open_saved_pages(spark, data_dir, out), expected)


def test_sync_parses_broker_files_in_only_one_query_plan(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1),
    )
    plans = []
    with watching_actions(
        lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    ):
        portfolio_sync(spark, data_dir, out)
    assert sum(r"\r?\n, -1)" in plan for plan in plans) == 1


def test_alert_panel_shows_only_the_latest_log(spark, tmp_path, out):
    def make_export_csv(year, category):
        return f"Date,Account,Description,Category,Amount\n{year}-01-05,Card,Shop,{category},-1\n"

    loaded_rows = [
        *household.loaded_export(1, "2026-05-01", make_export_csv(2026, "Older")),
        *household.loaded_export(1, "2026-06-01", make_export_csv(2024, "Latest")),
        *household.loaded_export(2, "2026-09-01", make_export_csv(2026, "Outranked")),
        *household.loaded_export(4, "2026-09-01", make_export_csv(2026, "No ledger")),
    ]
    inbox_files = household.drop_folder(
        2, only=["transactions"], transactions=make_export_csv(2025, "Groceries")
    )
    data_dir = write_tables(
        tmp_path,
        bank_transactions=loaded_rows,
        inbox_files=inbox_files,
        **household.build_reference_tables(1, 2, 3),
    )
    expected = [
        (1, 5, "2024", "unmapped", "Latest  (1 txns, $-1.00)"),
        (2, 0, "2025", "none", None),
    ]
    assert_same_rows(
        pages.current_alert_panel(spark, data_dir, out),
        [*expected, (3, 0, None, "none", None)],
    )


def test_daily_price_merge_scans_only_the_new_file_and_its_month_partition(
    spark, tmp_path, out
):
    history = [
        ("AAA", f"2026-0{month}-05", month, "2026-07-01") for month in range(1, 7)
    ]
    data_dir = write_tables(tmp_path / "price feed", daily_prices=history)
    loading.merge_price_updates(spark, data_dir, out)
    append_parquet_file(
        data_dir, "daily_prices", [("AAA", "2026-06-05", 7, "2026-07-02")]
    )
    files = get_scanned_files(lambda: loading.merge_price_updates(spark, data_dir, out))
    assert extract_shard_ids(files) == {"202606"}
    assert_same_rows(
        outputs.PRICES.read(spark, out),
        run_sql_definition(data_dir, "merge_price_updates"),
    )


@pytest.mark.parametrize(
    ("stream", "table", "arrival"),
    [
        (
            transactions.stream_monthly_totals,
            "bank_transactions",
            household.loaded_export,
        ),
        (
            transactions.stream_large_transactions,
            "bank_transactions",
            household.loaded_export,
        ),
        (
            portfolio.stream_download_pairs,
            "income_lines",
            lambda household_id: [(household_id, "2026-04-01", 1, "J", "A", "1")],
        ),
        (portfolio.stream_portfolio_sync, "inbox_files", household.drop_folder),
    ],
)
def test_single_household_batch_scans_only_its_shard(
    spark, tmp_path, out, stream, table, arrival
):
    initial_tables = {
        table: [row for household_id in HOUSEHOLDS for row in arrival(household_id)]
    }
    data_dir = write_tables(
        tmp_path / "data", **initial_tables, **household.build_reference_tables()
    )
    stream(spark, data_dir, out)
    append_parquet_file(data_dir, table, arrival(1))
    assert (
        len(extract_shard_ids(get_scanned_files(lambda: stream(spark, data_dir, out))))
        == 1
        < len(extract_shard_ids(Path(out).rglob("*")))
    )


def test_multi_household_batch_scans_a_fraction_of_a_large_table(spark, out):
    columns = (
        "id DIV 4 AS household_id",
        "TIMESTAMP_NTZ '2026-01-01' AS exported_at",
        "'a' AS kind",
        "id AS batch_id",
    )
    portfolio.EXPORT_TIMES.merge(out, spark.range(3_000_000).selectExpr(*columns))
    matched_df = read_household_rows(
        portfolio.EXPORT_TIMES, out, spark.range(0, 750_000, 2_500).toDF("household_id")
    )
    assert len(matched_df.collect()) == 1_200
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1_000_000
