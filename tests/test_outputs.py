"""Round-trip tests for versioned tables, holdings snapshots and alert logs."""

import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, rand

from hearthbook.jobs import outputs
from hearthbook.sources import versions
from hearthbook.sources.csv_outputs import (
    get_latest_snapshot_dates,
    read_holdings,
    write_holdings,
)
from hearthbook.sources.tables import read_table
from hearthbook.toolkit.frames import create_local_df
from tests.support import assert_same_rows, collect_rows

NOTES = versions.Table(
    "notes",
    "owner bigint, year int, note string",
    key=("owner",),
    partition_by=("year",),
)
LOG_LINES_SCHEMA = "household_id bigint, year int, line_no bigint, line string"
EDGE_CASE_TEXTS = [
    "",
    " padded\t",
    'a "quote", a comma',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
]
EDGE_CASE_TEXTS += [
    "#comment",
    "null",
    "Zürich 😀",
    '""',
    "\ufeffmarked",
    "ends\r",
    "nul\0byte",
]


def notes(spark, *rows):
    return create_local_df(spark, rows, NOTES.schema)


def holdings(spark, *descriptions):
    amounts = (
        Decimal("0.000001"),
        Decimal("-9999999999999999.99"),
        Decimal(0),
        1e-7 / 3,
    )
    rows = [(1, text, text, "Bond", text, "IRA", *amounts) for text in descriptions]
    return create_local_df(spark, rows, outputs.HOLDINGS_SCHEMA)


def with_failing_partition(df):
    """Append a partition that raises an error, so that a write fails after the other partitions are written."""
    return df.unionByName(
        df.repartition(1).filter(raise_error("made-up failure").isNull() & (rand() < 2))
    )


def test_merge_replaces_all_rows_of_matched_keys_and_preserves_other_keys(spark, out):
    assert NOTES.read(spark, out).isEmpty()
    NOTES.merge(
        out,
        notes(spark, (1, 2025, "a"), (1, 2026, "b"), (2, 2025, None), (3, 2025, "c")),
    )
    NOTES.merge(out, notes(spark, (1, 2026, "")), scope=notes(spark, (3, 0, None)))
    assert_same_rows(NOTES.read(spark, out), [(1, 2026, ""), (2, 2025, None)])
    NOTES.replace(out, notes(spark))
    assert NOTES.read(spark, out).isEmpty()


def test_table_is_compacted_at_version_limit(spark, out, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    for step in range(4):
        NOTES.merge(out, notes(spark, (step % 3, 2026, str(step))))
    assert len(versions.list_active_versions(spark, f"{out}/notes")) == 2
    assert_same_rows(
        NOTES.read(spark, out), [(0, 2026, "3"), (1, 2026, "1"), (2, 2026, "2")]
    )


def test_compaction_preserves_updates_and_deletes(spark, out, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    NOTES.merge(
        out,
        spark.range(5_000).selectExpr(
            "id AS owner", "2026 AS year", "sha2(string(id), 256) AS note"
        ),
    )
    for owner in range(3):
        NOTES.merge(
            out,
            notes(spark, (owner, 2026, "new")),
            scope=notes(spark, (owner + 1, 0, None)),
        )
    assert [
        version_dir.rsplit("=")[-1]
        for version_dir in versions.list_active_versions(spark, f"{out}/notes")
    ] == ["4", "5"]
    assert_same_rows(
        NOTES.read(spark, out).filter("owner < 4"),
        [(owner, 2026, "new") for owner in range(3)],
    )
    assert NOTES.read(spark, out).count() == 4_999


def test_merge_key_matching_is_null_safe(spark, out):
    NOTES.merge(out, notes(spark, (None, 2026, "old"), (1, 2026, "kept")))
    NOTES.merge(out, notes(spark, (None, 2026, "new")))
    assert_same_rows(NOTES.read(spark, out), [(None, 2026, "new"), (1, 2026, "kept")])


def test_affected_shards_are_read_in_full_including_null_shard(spark, out):
    table = versions.Table("notes", NOTES.schema, shard_by="year")
    table.merge(
        out,
        notes(spark, (1, 2025, "a"), (1, 2026, "b"), (1, None, "old"), (2, None, "c")),
    )
    table.merge(out, notes(spark))
    table.merge(out, notes(spark, (1, None, "new")))
    current_rows = [
        (1, 2025, "a"),
        (1, 2026, "b"),
        (1, None, "old"),
        (2, None, "c"),
        (1, None, "new"),
    ]
    for years in ([], [1999], [2026], [None], [2025, None]):
        incoming_df = notes(spark, *[(9, year, None) for year in years])
        assert_same_rows(
            table.read_shards_of(out, incoming_df),
            [row for row in current_rows if row[1] in years],
        )


def test_failed_write_is_not_visible_to_readers(spark, out):
    NOTES.merge(out, notes(spark, (1, 2026, "kept")))
    with pytest.raises(Exception, match="made-up failure"):
        NOTES.merge(
            out,
            notes(spark, (1, 2026, "lost")),
            scope=with_failing_partition(notes(spark, (1, 2026, None))),
        )
    NOTES.merge(out, notes(spark, (2, 2026, "next")))
    assert_same_rows(NOTES.read(spark, out), [(1, 2026, "kept"), (2, 2026, "next")])


def test_snapshot_round_trip_preserves_values_and_column_order(spark, out):
    holdings_df = holdings(spark, *EDGE_CASE_TEXTS, "long " * 50_000)
    write_holdings(holdings_df, out, date(2026, 1, 1))
    assert sorted(collect_rows(read_holdings(spark, out))) == sorted(
        collect_rows(holdings_df)
    )
    assert (
        next(Path(out).rglob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith(",".join(holdings_df.columns))
    )


def test_rerun_replaces_same_date_snapshot_and_failed_run_commits_nothing(spark, out):
    with pytest.raises(FileNotFoundError):
        read_holdings(spark, out)
    for day, text in [(2, "second"), (1, "first"), (2, "second again")]:
        write_holdings(holdings(spark, text), out, date(2026, 1, day))
    with pytest.raises(Exception, match="made-up failure"):
        write_holdings(
            with_failing_partition(holdings(spark, "third")), out, date(2026, 1, 3)
        )
    assert collect_rows(read_holdings(spark, out), "description") == [("second again",)]
    assert collect_rows(read_holdings(spark, out, date(2026, 1, 1)), "description") == [
        ("first",)
    ]


def test_malformed_numbers_in_edited_snapshot_fall_back_to_defaults(spark, out):
    with versions.new_version(
        spark, f"{out}/holdings_snapshots/snapshot_date=2026-01-01"
    ) as version_dir:
        Path(version_dir).mkdir(parents=True)
        Path(version_dir, "edited.csv").write_text(
            "a,b,c,d,e,f,g,h,i,j\n1,A,,Bond,J,IRA,1,n/a,5,NaN\n1,B,,Bond,J,IRA,1,7,?,2.5\n"
        )
    reloaded_df = read_holdings(spark, out).select(
        "market_value", "cost_basis", "annual_income"
    )
    assert_same_rows(reloaded_df, [(0, 5, 0), (7, 7, 2.5)])


def test_latest_snapshot_dates_use_single_file_scan(spark, out):
    write_holdings(
        holdings(spark, "first"),
        out,
        date(2025, 1, 1),
        spark.range(1, 3).toDF("household_id"),
    )
    write_holdings(
        holdings(spark, "later"),
        out,
        date(2025, 1, 2),
        spark.range(1, 2, 1, 1).toDF("household_id"),
    )
    for days in range(7, 365, 7):
        snapshot_dirs = (
            f"{out}/holdings_snapshots/snapshot_date={date(2025, 1, 2) + timedelta(n)}"
            for n in (0, days)
        )
        shutil.copytree(*snapshot_dirs)
    dates_df = get_latest_snapshot_dates(spark, out)
    assert (
        dates_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert_same_rows(dates_df, [(1, date(2026, 1, 1)), (2, date(2025, 1, 1))])


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "allocation_map").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "position_lines")
