"""Reconciliation tests with injected faults: a job records control totals and publishes no results on a mismatch."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from hearthbook import cli
from hearthbook.jobs import outputs, refresh
from hearthbook.jobs.balance import ReconciliationError, check_balance
from hearthbook.operators import budget, holdings
from hearthbook.operators.conservation import (
    METRIC_COLUMNS,
    IN,
    OUT,
    Audit,
    ControlTotal,
)
from hearthbook.toolkit.frames import create_local_df, union_by_name
from tests import household
from tests.support import assert_same_rows, collect_rows, watching_actions, write_tables


def read_combined_tables(tables, spark, root):
    return union_by_name(*[table.read(spark, root) for table in tables.values()])


def run_audit(spark, **tables):
    audit = Audit(
        {side: [ControlTotal("cash", side, col("amount"), 1)] for side in (IN, OUT)}
    )
    for side, rows in zip((IN, OUT), tables.values()):
        audit.store(
            side, create_local_df(spark, rows, "household_id bigint, amount int")
        )
    return audit


def test_totals_trigger_no_action_and_detect_per_household_mismatches(spark, out):
    audit = run_audit(spark, came=[(1, 5), (2, 7)], went=[(1, 7), (2, 5)])
    actions = []
    with watching_actions(actions.append):
        assert audit.totals() == [("cash", 2, 12, 0, 0, 12, False)]
    assert not actions
    with pytest.raises(ReconciliationError, match="2 accounts"):
        check_balance(
            out, "budget", audit, create_local_df(spark, [], "household_id bigint")
        )


def test_refresh_records_control_totals_and_publishes_no_results_on_mismatch(
    spark, tmp_path, out, monkeypatch
):
    files = household.drop_folder(1) + household.drop_folder(
        2, primary="", transactions=""
    )
    data_dir = write_tables(
        tmp_path, inbox_files=files, **household.build_reference_tables(1)
    )
    net_amount = Decimal("-9885.01")
    expected = [
        ("value", 12, 48_150, 4, 16_150, 32_000),
        ("income", 7, 804, 1, 99, 705),
        ("report", 13, net_amount, 0, 0, net_amount),
        ("ledger", 13, net_amount, 2, -12_000, net_amount + 12_000),
    ]
    assert_same_rows(
        refresh.reconcile_refresh(spark, data_dir, out), [(1, *row) for row in expected]
    )
    totals_df = read_combined_tables(outputs.RUN_TOTALS, spark, out).filter("balanced")
    assert_same_rows(totals_df.select("flow", *METRIC_COLUMNS), expected)
    excluded_df = outputs.LEFT_OUT_OF_HOLDINGS.read(spark, out).filter(
        "reason <> 'no_holding'"
    )
    assert_same_rows(
        excluded_df.select("symbol", "reason"),
        [("AAA", "not_listed"), ("ZZZ", "no_position")],
    )

    def list_commit_markers():
        return {
            path.relative_to(out)
            for name in ("_COMPLETE", "_PARTIAL")
            for path in Path(out).rglob(name)
        }

    markers_before = list_commit_markers()
    consolidate = holdings.consolidate_holdings
    roll_up = budget.budget_rollup
    monkeypatch.setattr(
        holdings,
        "consolidate_holdings",
        lambda lines: consolidate(lines.filter("symbol <> 'CCC'")),
    )
    monkeypatch.setattr(
        budget,
        "budget_rollup",
        lambda resolved, *args: roll_up(resolved.union(resolved), *args),
    )
    assert (
        cli.main(["refresh_households", data_dir, "--output-dir", out])
        == cli.EXIT_RECONCILIATION_FAILED
    )
    assert {path.parts[0] for path in list_commit_markers() - markers_before} == {
        "run_totals",
        "household_accounts",
    }
    unbalanced_df = read_combined_tables(outputs.HOUSEHOLD_ACCOUNTS, spark, out).filter(
        "NOT balanced"
    )
    assert sorted(collect_rows(unbalanced_df, "household_id", "flow")) == [
        (1, "ledger"),
        (1, "value"),
    ]
