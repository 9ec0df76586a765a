"""Alerts need few input scans, and the optimisations do not change results. All transactions are synthetic."""

from decimal import Decimal
from unittest.mock import patch

import pytest

from hearthbook.jobs.pages import current_alert_panel
from hearthbook.operators import categories, outliers
from hearthbook.plans.books import Budgets
from hearthbook.rules import OutlierRules
from hearthbook.sources import budget_sheets
from hearthbook.toolkit.frames import create_local_df
from tests import household
from tests.support import assert_same_rows, collect_rows, watching_actions, write_tables

TAGGED_SCHEMA = (
    "household_id bigint, year int, line_no bigint, txn_date date, in_year boolean, account string, "
    "description string, category string, txn_type string, amount decimal(18,2)"
)
AMOUNTS = {
    "median between a small and a large one": [
        -1,
        10,
        "-250.00",
        "-250.01",
        -2_000,
        "-2000.05",
    ],
    "median just above that": [-1, 10, "-250.00", "-250.01", -2_000, "-2000.04"],
    "enough rows only with the nulls": [None, None, -900, -900, -5_000],
    "too few rows": [-900, -900, -900, -5_000],
    "no small ones": [-3_000, -3_000, -3_000, -3_000, -24_000, "-24000.01"],
    "repeated": [0, 0, 0, 9_000, 9_000],
    "all small": [1, 2, 3, 4, 5],
    "all null": [None, None],
    None: [-9_000],
}


@pytest.mark.parametrize("multiplier", ["8", "3", "0.5"])
def test_outliers_from_large_transactions_and_pivot_match_full_computation(
    spark, multiplier
):
    rules = OutlierRules(multiplier=Decimal(multiplier))
    rows = [
        (
            household_id,
            2026,
            1,
            None,
            False,
            None,
            "",
            category,
            txn_type,
            None if amount is None else Decimal(amount),
        )
        for household_id, txn_type in (
            (1, "Expense"),
            (2, "Transfer"),
            (None, "Income"),
        )
        for category, amounts in AMOUNTS.items()
        for amount in amounts
    ]
    tagged_df = create_local_df(spark, rows, TAGGED_SCHEMA)
    all_outliers = collect_rows(outliers.find_abnormal_transactions(tagged_df, rules))
    assert len(all_outliers) >= 4
    for input_df, expected in ((tagged_df, all_outliers), (tagged_df.limit(0), [])):
        pivot_df = categories.monthly_pivot(
            input_df, *outliers.small_amount_aggregates(rules)
        )
        large_df = outliers.large_transactions(input_df, rules)
        assert_same_rows(
            outliers.find_abnormal_transactions(large_df, rules, pivot=pivot_df),
            expected,
        )


def test_alerts_scan_transactions_only_for_exports_totals_and_large_amounts(
    spark, rough_dir
):
    scans = []

    def record_scans(df):
        leaves = (
            df._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .mkString("\n")
            .splitlines()
        )
        scans.extend(
            leaf
            for leaf in leaves
            if all(f"{name}#" in leaf for name in ("exported_at", "description"))
        )

    with watching_actions(record_scans):
        assert Budgets(spark, rough_dir).alerts.count()
    assert len(scans) == 3


def test_alert_panel_parses_budget_sheets_once_for_both_jobs(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "data",
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1, 2),
    )
    with patch.object(
        budget_sheets, "sheet_layouts", wraps=budget_sheets.sheet_layouts
    ) as parse_spy:
        panel_df = current_alert_panel(spark, data_dir, out)
    assert_same_rows(
        panel_df.select("household_id", "run_label").distinct(),
        [(1, "2026"), (2, None)],
    )
    # The page itself parses a copy that contains only the sheets of households without a stored ledger.
    assert (
        sum(
            "budget_sheets" in " ".join(call.args[0].inputFiles())
            for call in parse_spy.call_args_list
        )
        == 1
    )
