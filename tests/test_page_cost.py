"""Test that loading saved pages reads only the data they display and avoids redundant table scans."""

import os

from hearthbook.jobs import outputs
from hearthbook.jobs.budget import write_budget_ledger
from hearthbook.jobs.pages import PageTables
from hearthbook.plans.books import DownloadedBudgetPipeline
from hearthbook.sources.versions import Table
from hearthbook.toolkit.frames import create_local_df
from tests import household
from tests.support import assert_same_rows, collect_rows, watching_actions, write_tables


def make_pages_with_one_stored_ledger(spark, tmp_path, out):
    for amount in (5, 7):
        ledger_rows = [(1, "Expense", 2, 2026, "Groceries", amount, True)]
        outputs.LEDGER.merge(
            out, create_local_df(spark, ledger_rows, outputs.LEDGER.schema)
        )
    return PageTables(
        spark,
        write_tables(tmp_path / "data", **household.build_reference_tables(1, 2)),
        out,
    )


def test_sheets_are_parsed_only_for_households_without_stored_ledger(
    spark, tmp_path, out
):
    pages = make_pages_with_one_stored_ledger(spark, tmp_path, out)
    assert_same_rows(
        pages.yearly.select("household_id", "year", "expense"),
        [(1, 2026, 7), (2, 2025, 8_000)],
    )
    assert_same_rows(
        pages.layouts.select("household_id", "txn_type"),
        [(2, "Expense"), (2, "Income")],
    )


def test_overview_and_alert_panel_do_not_rescan_ledger(spark, tmp_path, out):
    pages = make_pages_with_one_stored_ledger(spark, tmp_path, out)
    assert_same_rows(
        pages.overview.select("household_id", "ledger_from"),
        [(1, "updated"), (2, "input")],
    )
    assert_same_rows(
        pages.alert_panel.select("household_id", "kind"), [(1, "none"), (2, "none")]
    )
    input_files = pages.overview.inputFiles() + pages.alert_panel.inputFiles()
    assert not [file for file in input_files if f"{out}/{outputs.LEDGER.name}/" in file]


def test_pages_scan_superseded_ledger_once_and_skip_key_scan_of_new_version(
    spark, tmp_path, out
):
    for name, household_ids in (("both", (1, 2)), ("one", (1,))):
        data_dir = write_tables(
            tmp_path / name,
            inbox_files=household.drop_folder(1),
            **household.build_reference_tables(*household_ids),
        )
        write_budget_ledger(out, DownloadedBudgetPipeline(spark, data_dir))
    pages = PageTables(spark, data_dir, out)
    files_per_action = []
    with watching_actions(
        lambda df: files_per_action.append(" ".join(df.inputFiles()))
    ):
        assert_same_rows(
            pages.yearly.select("household_id", "year"),
            [(1, 2025), (1, 2026), (2, 2025)],
        )
        assert len(collect_rows(pages.ledger_by_year)) == 14
    scan_counts = [
        sum(
            f"/{outputs.LEDGER.name}/version={n}/rows" in files
            for files in files_per_action
        )
        for n in (1, 2)
    ]
    assert scan_counts == [1, 2]


def test_explicit_and_inferred_merge_keys_agree_with_nulls_duplicates_and_empty_versions(
    spark, tmp_path
):
    table = Table("cells", "household_id bigint, amount bigint", key=("household_id",))
    merges = [
        ([(1, 1), (2, 1), (2, 1), (3, 1), (4, 1), (None, 1)], [1, 2, 3, 4, None]),
        ([(1, 2), (1, 2), (None, 2), (None, None)], [1, 1, 3, None]),
        ([], [4]),
        ([(5, 4)], [5]),
    ]
    expected = [(1, 2), (1, 2), (2, 1), (2, 1), (5, 4), (None, 2), (None, None)]
    for rows_in_scope in (False, True):
        root = str(tmp_path / str(rows_in_scope))
        for rows, keys in merges:
            scope_df = create_local_df(
                spark, [(key,) for key in keys], "household_id bigint"
            )
            table.merge(
                root,
                create_local_df(spark, rows, table.schema),
                scope_df,
                rows_in_scope=rows_in_scope,
            )
        assert_same_rows(table.read(spark, root), expected)
        assert_same_rows(table.read(spark, root, reused=True), expected)
