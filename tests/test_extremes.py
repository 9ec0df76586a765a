"""Boundary-case tests: empty tables, and extreme values in one household that could fail the run for all households."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from hearthbook.catalog import get_entry_points
from hearthbook.jobs import outputs
from hearthbook.jobs.refresh import refresh_households
from hearthbook.sources.csv_outputs import read_holdings
from tests import household
from tests.support import assert_same_rows, write_tables

# Queries whose logic depends on observed metrics or collected rows, and so could fail on empty input.
METRIC_JOBS = [
    "refresh_households",
    "market_statistics",
    "cash_flow_dashboard",
    "portfolio_dashboard",
    "open_saved_pages",
    "merge_price_updates",
    "unmapped_symbols",
    "approx_correlated_peers",
    "correlation_clusters",
    "minimum_variance_weights",
    "return_factors",
    "learn_symbol_allocations",
    "forecast_monthly_spending",
    "spending_segments",
    "bucket_transactions",
    "write_market_matrices",
    "carry_booked_years",
]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    queries = get_entry_points()
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda name: queries[name](spark, data_dir).count(), METRIC_JOBS
        )
    assert dict(zip(METRIC_JOBS, counts)) == dict.fromkeys(METRIC_JOBS, 0)


def test_extreme_amounts_and_years_in_one_household_do_not_fail_the_run(
    spark, tmp_path, out
):
    max_amount = "9999999999999999.99"
    extreme_files = household.drop_folder(
        2,
        primary=household.POSITIONS + f'"AAA","HUGE","1","1","{max_amount}"\n' * 2,
        income=household.INCOME + f'"Roth IRA","AAA","{max_amount}"\n' * 2,
        transactions=household.TRANSACTIONS
        + f"0202-01-01,Card,Shop,Groceries,-{max_amount}\n" * 20
        + "12/31/9999,,,,\n",
    )
    data_dir = write_tables(
        tmp_path,
        inbox_files=household.drop_folder(1) + extreme_files,
        **household.build_reference_tables(1, 2),
    )
    refresh_households(spark, data_dir, out, strict=True)

    assert_same_rows(
        read_holdings(spark, out)
        .filter("household_id = 1")
        .groupBy()
        .sum("market_value"),
        [(32_000,)],
    )
    groceries_df = outputs.LEDGER.read(spark, out).filter(
        "updated AND budget_line = 'Groceries'"
    )
    assert_same_rows(
        groceries_df.select("year", "amount"), [(2026, Decimal("5700.01")), (202, None)]
    )
    summary_df = (
        outputs.MONTHLY_SUMMARY.read(spark, out)
        .filter("total IS NULL")
        .select("year", "level", "jan", "feb")
    )
    assert_same_rows(
        summary_df, [(202, level, None, 0) for level in ("category", "type", "total")]
    )
    totals_df = outputs.LEDGER_TOTALS.read(spark, out).filter("amount IS NULL")
    assert_same_rows(totals_df, [(2, "Expense", 202, None)])
