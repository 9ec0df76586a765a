"""End-to-end tests from drop folders to both dashboard pages, using hand-calculated expected values."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthbook import cli
from hearthbook.jobs import outputs
from hearthbook.jobs.market import market_statistics
from hearthbook.jobs.pages import (
    PageTables,
    publish_cash_flow_page,
    publish_portfolio_page,
)
from hearthbook.operators.pairs import pivot_to_matrix
from hearthbook.sources.csv_outputs import read_holdings
from hearthbook.sources.versions import list_active_versions
from tests import household
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Import the drop folders for households 1 (valid files) and 2 (corrupt files), then refresh both."""
    base_dir = tmp_path_factory.mktemp("worked example")
    valid_dir, corrupt_dir = (
        base_dir / "drop" / f"household_id={household_id}" for household_id in (1, 2)
    )
    for folder in (valid_dir, corrupt_dir):
        folder.mkdir(parents=True)
    for name, text in household.DOWNLOADS.values():
        (valid_dir / name).write_text(text, encoding="utf-8-sig")
    for sheet, lines in household.SHEETS.items():
        rows = [
            ",,2025",
            *[f"{label},,{amount or ''}" for label, amount in lines.items()],
            "Total,,=SUM(C2:C19)",
        ]
        (valid_dir / f"budget_{sheet.lower()}.csv").write_text("\r\n".join(rows))
    # Synthetic, deliberately corrupted input files.
    (corrupt_dir / "transactions.csv").write_bytes(
        household.TRANSACTIONS.encode() + b"so\xffon,Card,Shop,Groceries,-1\n"
    )
    (corrupt_dir / "budget_expense.csv").write_text("Line,2025\nRent,plenty")
    (corrupt_dir / "budget_income.csv").write_text("Line,2025,2025")

    data_dir = str(base_dir / "data")
    output_dir = str(base_dir / "out")
    for name, rows in household.build_reference_tables(1).items():
        if name != "budget_sheets":
            append_parquet_file(data_dir, name, rows)
    assert (
        cli.main(
            [
                "import_drop_folders",
                data_dir,
                "--drop-dir",
                str(base_dir / "drop"),
                "--save",
                f"{base_dir}/found",
            ]
        )
        == 0
    )
    args = [
        "--output-dir",
        output_dir,
        "--as-of",
        "2026-04-02",
        "--strict",
        "--save",
        f"{base_dir}/outcomes",
    ]
    return SimpleNamespace(
        base=base_dir,
        data=data_dir,
        out=output_dir,
        status=cli.main(["refresh_households", data_dir, *args]),
    )


def test_import_discovers_all_downloads_by_original_file_name(spark, run):
    latest_files_df = spark.read.parquet(f"{run.base}/found").filter(
        "household_id = 1 AND is_newest"
    )
    assert_same_rows(
        latest_files_df.select("file_name"),
        [(name,) for name, _ in household.DOWNLOADS.values()],
    )


def test_household_failure_is_isolated_and_reported(spark, run):
    assert run.status == cli.EXIT_HOUSEHOLDS_FAILED
    expected_outcomes = [
        (1, "portfolio", "done", None, 8),
        (1, "budget", "done", None, 7),
    ]
    expected_outcomes += [
        (2, "portfolio", "missing_input", "primary", 0),
        (2, "budget", "invalid_input", "transactions", 0),
    ]
    assert_same_rows(spark.read.parquet(f"{run.base}/outcomes"), expected_outcomes)
    assert collect_rows(
        outputs.QUARANTINED_FILES.read(spark, run.out), "household_id", "status"
    ) == [(2, "bad_date")]
    expected_rejections = [(2, "Expense", "bad_amount"), (2, "Income", "repeated_year")]
    assert_same_rows(outputs.REJECTED_SHEETS.read(spark, run.out), expected_rejections)


def test_holdings(spark, run):
    expected = [
        ("AAA", "Large-Cap", "Joint_Brokerage", "Investment", 100, 10000, 8000, 200),
        ("AAA", "Large-Cap", "Roth IRA", "IRA", 100, 10000, 0, 300),
        ("AAA", "Large-Cap", "Work Pension", "IRA", 40, 4000, 3000, 100),
        ("BBB", "Large-Cap", "Roth IRA", "IRA", -10, -500, -500, 0),
        ("CASH", "Bond", "Joint_Brokerage", "Investment", 0, 1000, 1000, 5),
        ("CASH", "Bond", "Work Pension", "IRA", 0, 2000, 2000, 80),
        ("CCC", "Other/Unmapped", "Work Pension", "IRA", 5, 500, 600, 0),
        ("SWVXX", "Bond", "Joint_Brokerage", "Investment", 5000, 5000, 5000, 200),
    ]
    assert_same_rows(
        read_holdings(spark, run.out).drop("household_id", "description"), expected
    )


def test_portfolio_page(spark, run, out):
    page_df = publish_portfolio_page(PageTables(spark, run.data, run.out), out).filter(
        "section <> 'account_type'"
    )
    expected = [
        ("kpi", "", "$32,000", "+$12,900", "$885", "+67.54%", "2.77%", None),
        ("allocation", "Bond", "$8,000", "$0", "$285", None, "3.56%", "25.00%"),
        (
            "allocation",
            "Large-Cap",
            "$23,500",
            "$13,000",
            "$600",
            None,
            "2.55%",
            "73.44%",
        ),
        ("allocation", "Other/Unmapped", "$500", "$-100", "$0", None, "0.00%", "1.56%"),
        (
            "total",
            "Total Portfolio",
            "$32,000",
            "$12,900",
            "$885",
            None,
            "2.77%",
            "100.00%",
        ),
    ]
    assert_same_rows(page_df.drop("household_id", "account_type"), expected)
    shares_df = outputs.ALLOCATION_SHARES.read(spark, out)
    assert_same_rows(shares_df.groupBy().sum("weight_pct", "income_pct"), [(100, 100)])


def test_monthly_summary(spark, run):
    summary_df = outputs.MONTHLY_SUMMARY.read(spark, run.out).selectExpr(
        "row_no",
        "coalesce(category, txn_type)",
        "double(jan)",
        "double(feb)",
        "double(mar)",
        "double(total)",
    )
    expected = [
        ("Expense", -660, -4850, -2400.01, -7910.01),
        ("Groceries", -600, -2700, -2400.01, -5700.01),
        ("Hobbies", 0, -2000, 0, -2000),
        ("utilities", 0, -150, 0, -150),
        ("Restaurants", -60, 0, 0, -60),
        ("Income", 10000, 0, 25, 10025),
        ("Paychecks", 10000, 0, 0, 10000),
        ("Interest", 0, 0, 25, 25),
        ("Transfer", -9000, 0, 0, -9000),
        ("Transfers", -9000, 0, 0, -9000),
        ("UNMAPPED", 0, 0, -3000, -3000),
        ("Mystery", 0, 0, -3000, -3000),
        (None, 340, -4850, -5375.01, -9885.01),
    ]
    assert_same_rows(
        summary_df, [(row_no, *row) for row_no, row in enumerate(expected, 1)]
    )


def test_category_lookup_and_register(spark, run):
    lookup_df = outputs.CATEGORY_LOOKUP.read(spark, run.out)
    assert collect_rows(lookup_df, "category", "txn_type") == sorted(
        household.TYPES.items()
    )
    register_rows = sorted(
        collect_rows(outputs.REGISTER.read(spark, run.out), "register_no", "line_no")
    )
    assert register_rows == list(
        enumerate([1, 6, 7, 10, 12, 2, 8, 3, 4, 9, 5, 13, 11], 1)
    )


def test_alert_log(run):
    [log_path] = Path(run.out, "alert_logs").rglob("*.txt")
    alias_hint = (
        "(add an alias in budget_category_aliases.csv if one deserves its own row):"
    )
    assert log_path.parts[-3:-1] == ("year=2026", "household_id=1")
    assert log_path.read_text(encoding="utf-8").splitlines() == [
        "Alerts - generated 2026-04-02 00:00",
        "=" * 60,
        "",
        "UNMAPPED CATEGORIES (add to category_type_mapping.csv):",
        "  - Mystery  (1 txns, $-3,000.00)",
        "",
        f"EXPENSE CATEGORIES ROLLED INTO 'OTHERS' {alias_hint}",
        "  - Hobbies  ($-2,000.00)",
        "",
        f"INCOME CATEGORIES ROLLED INTO 'OTHERS' {alias_hint}",
        "  - Interest  ($25.00)",
        "",
        "ABNORMAL TRANSACTIONS (2 flagged):",
        "  - 2026-01-15  Paychecks                 $   10,000.00  Payroll  (Checking)",
        "  - 2026-03-01  Groceries                 $   -2,400.01  Banquet  (Card)",
        "",
    ]


def test_ledger(spark, run):
    ledger_df = (
        outputs.LEDGER.read(spark, run.out)
        .filter("year = 2026")
        .select("txn_type", "budget_line", "amount")
    )
    expenses = {
        "Groceries": Decimal("5700.01"),
        "Dining": 60,
        "Utilities": 150,
        "Travel": 0,
        "Others": 2000,
    }
    expected = [("Expense", *line) for line in expenses.items()]
    expected += [("Income", "Salary", 10000), ("Income", "Others", 25)]
    assert_same_rows(ledger_df, expected)


def test_cash_flow_page_falls_back_to_budget_sheets_when_ledger_is_missing(
    spark, run, tmp_path, out
):
    page_tables = PageTables(
        spark, write_tables(tmp_path, **household.build_reference_tables(1, 3)), run.out
    )
    expected = [
        (1, 2025, False, "$10,000", "$8,000", "+$2,000", "20.00%", 0, 0, 0),
        (1, 2026, True, "$10,025", "$7,910", "+$2,115", "21.10%", 1, 2, 2),
        (3, 2025, True, "$10,000", "$8,000", "+$2,000", "20.00%", 0, 0, 0),
    ]
    assert_same_rows(publish_cash_flow_page(page_tables, out), expected)
    published_tables = (
        outputs.CASH_FLOW_SERIES,
        outputs.RECENT_LEDGERS,
        outputs.ALERT_ITEMS,
        outputs.ALERT_PANEL,
    )
    assert [table.read(spark, out).count() for table in published_tables] == [
        9,
        14,
        5,
        6,
    ]


def test_cli_opens_saved_pages_and_page_commands_do_not_modify_them(
    spark, run, tmp_path
):
    def get_output_mtimes():
        files = (
            path
            for path in Path(run.out).rglob("*")
            if path.is_file() and outputs.LOADED_SUBDIR not in path.parts
        )
        return {path: path.stat().st_mtime_ns for path in files}

    def run_command(name, data_dir, *options):
        result_path = f"{tmp_path}/{name}{len(options)}"
        assert (
            cli.main(
                [
                    name,
                    data_dir,
                    "--output-dir",
                    run.out,
                    "--save",
                    result_path,
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(result_path)

    mtimes_before = get_output_mtimes()
    old_exports_dir = write_tables(
        tmp_path / "old",
        position_lines=[
            (1, "primary", "2025-01-01", 1, "Joint", "SOLD", None, "1", "5", "5")
        ],
        income_lines=[(1, "2025-01-01", 1, "Joint", "SOLD", "1")],
        bank_transactions=household.loaded_export(
            1, "2025-04-01", household.TRANSACTIONS.replace("2026", "2025")
        ),
        **household.build_reference_tables(1),
    )
    assert (
        run_command("portfolio_dashboard", old_exports_dir, "--as-of", "2026-04-02")
        .first()
        .market_value
        == "$5"
    )
    assert collect_rows(
        run_command("cash_flow_dashboard", old_exports_dir), "year"
    ) == [(2025,)]

    expected_portfolio = (date(2026, 4, 2), 32_000, 12_900, 885)
    expected_cash_flow = (
        "updated",
        2026,
        10_025,
        Decimal("7910.01"),
        Decimal("2114.99"),
        211_499 / 10_025,
    )
    assert_same_rows(
        run_command("open_saved_pages", run.data),
        [(1, *expected_portfolio, *expected_cash_flow)],
    )
    panel_df = run_command(
        "open_saved_pages", run.data, "--page", "alert_panel"
    ).select("line_no", "kind", "run_label")
    kind_by_line_no = {
        5: "unmapped",
        8: "others",
        11: "others",
        14: "abnormal",
        15: "abnormal",
    }
    assert_same_rows(panel_df, [(*item, "2026") for item in kind_by_line_no.items()])
    assert get_output_mtimes() == mtimes_before


def test_market_statistics(spark, tmp_path, out):
    days = [
        "2025-01-31",
        "2025-02-28",
        "2025-03-31",
        "2025-04-30",
        "2025-05-30",
        "2025-06-02",
    ]
    closes = {
        "AAA": [100, 110, 99, 108.9, 108.9, 1],
        "BBB": [None, 50, 60, 48, 48, 1],
        "FLAT": [10] * 6,
    }
    dividends = {
        "2023-12-31": "0.40",
        "2024-01-01": "0.50",
        "2024-12-31": "0.55",
        "2025-01-01": "0.60",
    }
    data_dir = write_tables(
        tmp_path,
        daily_prices=[
            (symbol, day, close, day)
            for symbol in closes
            for day, close in zip(days, closes[symbol])
        ],
        dividend_payments=[("AAA", *payment) for payment in dividends.items()],
        watchlists=[(1, symbol) for symbol in closes],
    )
    result_df = market_statistics(spark, data_dir, out, as_of=date(2025, 6, 1))
    by_symbol = result_df.filter("symbol_b = ''").groupBy("symbol_a")
    symbol_stats_df = by_symbol.pivot("statistic", ["mean", "std", "income"]).max(
        "value"
    )
    assert_same_rows(
        symbol_stats_df,
        [
            ("AAA", 0.025, (0.0275 / 3) ** 0.5, 1.05),
            ("BBB", 0, 0.2, 0),
            ("FLAT", 0, 0, 0),
        ],
    )
    correlations_df = pivot_to_matrix(
        result_df.filter("statistic = 'corr'"), list(closes), "value"
    )
    assert_same_rows(
        correlations_df,
        [("AAA", 1, -1, None), ("BBB", -1, 1, None), ("FLAT", None, None, None)],
    )

    [version_dir] = list_active_versions(spark, f"{out}/market_statistics")
    rows_by_statistic = {
        name: [
            row
            for part in Path(version_dir, name).glob("*.csv")
            for row in csv.DictReader(part.read_text().splitlines())
        ]
        for name in ("mean", "std", "income", "corr", "cov", "growth")
    }
    assert [len(rows) for rows in rows_by_statistic.values()] == [3, 3, 3, 9, 9, 12]
    final_growth = {
        row["symbol"]: float(row["growth"])
        for row in rows_by_statistic["growth"]
        if row["month_end"] == "2025-05-31"
    }
    assert final_growth == pytest.approx({"AAA": 1.089, "BBB": 0.96, "FLAT": 1})
