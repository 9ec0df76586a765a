"""Test that jobs are idempotent, recover from interruptions and preserve unrelated data in partial runs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from hearthbook.jobs import budget, loading, outputs, pages, portfolio, refresh
from hearthbook.operators.transactions import parse_lines
from tests import household, inbox_model
from tests.support import (
    Stopped,
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql_definition,
    fail_before_merge,
    write_tables,
)


def test_restarted_refresh_runs_only_incomplete_job(spark, tmp_path, out, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1),
    )
    with fail_before_merge(outputs.MONTHLY_SUMMARY), pytest.raises(Stopped):
        refresh.refresh_households(spark, data_dir, out, run_id="nightly")
    assert outputs.JOB_STATUS["budget"].read(spark, out).isEmpty()

    monkeypatch.setitem(
        refresh.JOBS,
        "portfolio",
        lambda *_, **__: pytest.fail("The finished job ran again."),
    )
    status_df = refresh.refresh_households(
        spark, data_dir, out, run_id="nightly", strict=True
    )
    assert_same_rows(
        status_df, [(1, "portfolio", "done", None, 8), (1, "budget", "done", None, 7)]
    )
    assert_same_rows(
        outputs.LEDGER.read(spark, out), inbox_model.close_budget_year(data_dir)
    )
    tables = (
        outputs.REGISTER,
        outputs.MONTHLY_SUMMARY,
        outputs.ALERTS,
        outputs.CATEGORY_LOOKUP,
    )
    assert [table.read(spark, out).count() for table in tables] == [13, 13, 5, 8]


def test_refresh_rejects_unknown_job(spark):
    with pytest.raises(ValueError, match="taxes"):
        refresh.refresh_households(spark, "unused", jobs=["taxes"])


def test_partial_backfill_preserves_other_households(spark, tmp_path, out):
    loaded_dir = outputs.get_loaded_dir(spark, out)
    invalid_export = household.loaded_export(
        2, text=household.TRANSACTIONS + "soon,Card,Shop,Groceries,-1\n"
    )
    initial_dir = write_tables(
        tmp_path / "both",
        bank_transactions=household.loaded_export(1) + invalid_export,
        **household.build_reference_tables(1, 2),
    )
    budget.backfill_budget_years(spark, initial_dir, out)
    assert collect_rows(
        outputs.UNUSABLE_EXPORTS.read(spark, loaded_dir), "household_id", "reason"
    ) == [(2, "bad_date")]

    corrected_dir = write_tables(
        tmp_path / "mended",
        bank_transactions=household.loaded_export(2),
        **household.build_reference_tables(2),
    )
    budget.backfill_budget_years(spark, corrected_dir, out)
    assert outputs.UNUSABLE_EXPORTS.read(spark, loaded_dir).isEmpty()
    expected_ledger = [
        (household_id, *row[1:])
        for household_id in (1, 2)
        for row in run_sql_definition(corrected_dir, "backfill_budget_years")
    ]
    assert_same_rows(outputs.LEDGER.read(spark, loaded_dir), expected_ledger)
    totals_df = outputs.LEDGER_TOTALS.read(spark, loaded_dir).filter(
        "year = 2026 AND txn_type = 'Expense'"
    )
    assert_same_rows(
        totals_df.select("household_id", "amount"),
        [(1, Decimal("7910.01")), (2, Decimal("7910.01"))],
    )


def test_rejected_sheets_clear_ledger_and_corrected_sheets_restore_backfilled_years(
    spark, tmp_path, out
):
    reference_tables = household.build_reference_tables(1)
    loaded_dir = outputs.get_loaded_dir(spark, out)
    valid_dir = write_tables(
        tmp_path / "good",
        bank_transactions=household.loaded_export(1),
        **reference_tables,
    )
    budget.backfill_budget_years(spark, valid_dir, out)

    headerless_tables = reference_tables | {
        "budget_sheets": [
            row for row in reference_tables["budget_sheets"] if row[2] > 1
        ]
    }
    assert pages.cash_flow_dashboard(
        spark, write_tables(tmp_path / "broken", **headerless_tables), out
    ).isEmpty()
    assert (
        outputs.LEDGER.read(spark, loaded_dir).isEmpty()
        and outputs.LEDGER_TOTALS.read(spark, loaded_dir).isEmpty()
    )

    budget.backfill_budget_years(
        spark, write_tables(tmp_path / "mended", **reference_tables), out
    )
    assert_same_rows(
        outputs.LEDGER.read(spark, loaded_dir),
        run_sql_definition(valid_dir, "backfill_budget_years"),
    )


def test_close_budget_year_retains_only_result_checkpoint(spark, tmp_path, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    data_dir = write_tables(
        tmp_path,
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1),
    )
    assert budget.close_budget_year(spark, data_dir, out).count() == 14
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_holdings_merge_is_idempotent_after_interruption(spark, tmp_path, out):
    loaded_at = {1: "2026-03-01", 2: "2026-04-01", 3: "2026-05-01", 4: "2026-03-01"}
    data_dir = write_tables(
        tmp_path,
        position_lines=[
            (
                household_id,
                "primary",
                load_date,
                1,
                "Joint",
                "SOLD",
                None,
                "1",
                "5",
                "5",
            )
            for household_id, load_date in loaded_at.items()
        ],
        income_lines=[
            (household_id, load_date, 1, "Joint", "SOLD", "1")
            for household_id, load_date in loaded_at.items()
        ],
        inbox_files=[
            file
            for household_id in (1, 2, 3, 5)
            for file in household.drop_folder(household_id)
        ],
    )
    with fail_before_merge(outputs.HOLDINGS, after_writes=1), pytest.raises(Stopped):
        portfolio.merge_holdings_snapshot(spark, data_dir, out)
    merged_df = portfolio.merge_holdings_snapshot(spark, data_dir, out)
    assert_same_rows(merged_df, inbox_model.merge_holdings_snapshot(data_dir))
    assert_same_rows(
        merged_df.filter("symbol = 'SOLD'").select("household_id"), [(3,), (4,)]
    )


def test_export_merge_is_order_independent_and_idempotent(spark, tmp_path):
    old_df = parse_lines(
        make_input_df(
            spark,
            "bank_transactions",
            household.loaded_export(1) + household.loaded_export(2),
        )
    )
    new_df = parse_lines(
        make_input_df(
            spark, "bank_transactions", household.loaded_export(1, "2026-05-01")[:4]
        )
    )
    for scenario, batches in {
        "in order": (old_df, new_df, new_df),
        "old one late": (new_df, old_df),
    }.items():
        for batch_df in batches:
            loading.merge_exports(f"{tmp_path}/{scenario}", batch_df, loading.INBOX)
        transactions_df = outputs.CURRENT_TRANSACTIONS.read(
            spark, f"{tmp_path}/{scenario}"
        )
        assert_same_rows(
            transactions_df.groupBy("household_id", "year").count(),
            [(1, 2026, 4), (2, 2026, 13)],
        )


def test_price_merge_handles_out_of_order_downloads_and_interruption(spark, out):
    earlier_batch = [
        ("AAA", "2026-01-05", 10.0, "2026-01-06"),
        ("AAA", "2026-01-02", 9.0, "2026-01-06"),
    ]
    later_batch = [("AAA", "2026-01-05", 11.0, "2026-01-07")] * 2 + [
        ("AAA", "2026-01-02", float("nan"), "2026-01-07")
    ]
    loading.merge_downloads(out, make_input_df(spark, "daily_prices", later_batch))
    with fail_before_merge(outputs.PRICE_VERSIONS), pytest.raises(Stopped):
        loading.merge_downloads(
            out, make_input_df(spark, "daily_prices", earlier_batch)
        )
    loading.merge_downloads(
        out, make_input_df(spark, "daily_prices", earlier_batch + later_batch)
    )
    expected = [
        ("AAA", date(2026, 1, 2), 9, datetime(2026, 1, 6), 1),
        ("AAA", date(2026, 1, 5), 11, datetime(2026, 1, 7), 2),
    ]
    assert_same_rows(outputs.PRICES.read(spark, out), expected)
    assert collect_rows(outputs.UNUSABLE_PRICES.read(spark, out), "price_date") == [
        (date(2026, 1, 2),)
    ]


def test_corrected_file_is_removed_from_quarantine_and_header_report(
    spark, tmp_path, out
):
    for scenario, header, error_count in [
        ("broken", "Ticker", 1),
        ("mended", "Symbol", 0),
    ]:
        files = household.drop_folder(
            1, secondary=household.SECONDARY_POSITIONS.replace("Symbol", header)
        )
        data_dir = write_tables(tmp_path / scenario, inbox_files=files)
        loading.validate_inbox_files(spark, data_dir, out)
        loading.read_flat_positions(spark, data_dir, out)
        assert (
            collect_rows(outputs.QUARANTINED_FILES.read(spark, out), "status")
            == [("missing_column",)] * error_count
        )
        assert (
            collect_rows(outputs.UNREADABLE_POSITION_FILES.read(spark, out), "reason")
            == [("no_symbol_header",)] * error_count
        )
