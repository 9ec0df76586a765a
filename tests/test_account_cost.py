"""Per-household reconciliation reuses a job's results instead of recomputing them."""

from hearthbook.jobs import outputs
from hearthbook.jobs.portfolio import portfolio_sync
from hearthbook.operators.conservation import Audit
from tests import household
from tests.support import assert_same_rows, write_tables


def test_portfolio_sync_reconciliation_does_not_recompute_joins(
    spark, tmp_path, out, monkeypatch
):
    original_accounts, plans = Audit.accounts, []

    def capture_plan(audit, households):
        accounts_df = original_accounts(audit, households)
        plans.append(accounts_df._jdf.queryExecution().executedPlan().toString())
        return accounts_df

    monkeypatch.setattr(Audit, "accounts", capture_plan)
    data_dir = write_tables(
        tmp_path / "data",
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1),
    )
    portfolio_sync(spark, data_dir, out, by_household=True)
    accounts_df = (
        outputs.HOUSEHOLD_ACCOUNTS["portfolio"]
        .read(spark, out)
        .select("flow", "amount_out", "balanced")
    )
    assert_same_rows(accounts_df, [("value", 32_000, True), ("income", 705, True)])
    assert ["Join" in plan for plan in plans] == [False]
