"""Edge-case tests for error-prone business rules and the parameters that configure them."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from hearthbook.operators import holdings, income, outliers, pairs, positions, returns
from hearthbook.plans import budget, market
from hearthbook.plans import inbox as inbox_queries
from hearthbook.plans.books import Market, Spending
from hearthbook.rules import OUTLIER_RULES, PORTFOLIO_RULES
from hearthbook.session import changed_settings
from hearthbook.sources import inbox
from hearthbook.sources.broker_files import (
    read_flat_positions,
    read_sectioned_positions,
)
from hearthbook.toolkit.frames import create_local_df
from tests import household, inbox_model
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_sql_definition,
    read_table_rows,
    write_tables,
)

DAY = "2026-04-01"


def test_rows_use_nearest_section_header_without_blank_separator(spark):
    files = household.drop_folder(
        1, primary=household.POSITIONS.replace("\n\nRoth", "\nRoth")
    )
    account_counts_df = (
        read_sectioned_positions(make_input_df(spark, "inbox_files", files))
        .groupBy("account_name")
        .count()
    )
    assert_same_rows(account_counts_df, [("Joint_Brokerage", 4), ("Roth IRA", 2)])


def test_uses_leftmost_header_matching_configured_keyword(spark):
    content = "Account Name,Symbol,Face Value,Current Value\nJoint, ** ,1,2\n"
    files_df = make_input_df(
        spark, "inbox_files", household.drop_folder(1, secondary=content)
    )
    columns = ("description", "market_value", "cost_basis")
    assert collect_rows(read_flat_positions(files_df), *columns) == [("CASH", "1", "0")]
    assert collect_rows(
        read_flat_positions(files_df, {"market_value": "Current Value"}), *columns
    ) == [("CASH", "2", "0")]


@pytest.mark.parametrize(
    ("fragments", "kept_symbol"), [(("xx",), "CASH"), ((), "SOXX")]
)
def test_cash_substring_rule_overmatches_unless_overridden(
    spark, fragments, kept_symbol
):
    lines = [
        (1, "secondary", DAY, n, "Work pension", symbol, *[None] * 4)
        for n, symbol in enumerate(["SOXX", "**", None])
    ]
    conformed_df = positions.conform_positions(
        make_input_df(spark, "position_lines", lines),
        make_input_df(spark, "account_filters", [(1, "Pension"), (1, "work")]),
        replace(PORTFOLIO_RULES, secondary_cash_fragments=fragments),
    )
    assert_same_rows(
        conformed_df.select("line_no", "symbol"),
        [(0, kept_symbol), (1, "CASH"), (2, "CASH")],
    )


def test_income_is_credited_once_and_cash_falls_back_to_flat_rate(spark):
    lots = [
        ("primary", "AAA", "100"),
        ("primary", "AAA", "300"),
        ("secondary", "AAA", "40"),
        ("secondary", None, "1000"),
    ]
    lines = [
        (1, broker, DAY, n, "Roth IRA", symbol, None, "1", value, None)
        for n, (broker, symbol, value) in enumerate(lots)
    ]
    payments = [
        (1, DAY, 1, "Roth IRA", "AAA", "$4"),
        (1, DAY, 2, "roth_ira", "AAA", "$6"),
    ]
    conformed_df = positions.conform_positions(
        make_input_df(spark, "position_lines", lines),
        make_input_df(spark, "account_filters", [(1, "")]),
    )
    estimated_df = income.estimate_income(
        conformed_df,
        income.income_by_account(make_input_df(spark, "income_lines", payments)),
    )
    assert_same_rows(
        estimated_df.select("line_no", "annual_income"),
        [(0, 0), (1, 10), (2, 1), (3, 30)],
    )


def test_account_classification_uses_first_matching_rule(spark):
    expected = {
        "Roth IRA": "IRA",
        "Roth Saver": "Roth",
        "Admiral": "IRA",
        "Joint": "Investment",
    }
    accounts_df = create_local_df(
        spark, [(name,) for name in expected], "account_name string"
    )
    assert dict(collect_rows(holdings.classify_accounts(accounts_df))) == expected
    roth_first_rules = replace(
        PORTFOLIO_RULES, account_types=(("roth", "Roth"), ("ira", "IRA"))
    )
    assert dict(
        collect_rows(holdings.classify_accounts(accounts_df, roth_first_rules))
    ) == expected | {"Roth IRA": "Roth"}


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (OUTLIER_RULES, [(-3300, 3200)]),
        (
            replace(OUTLIER_RULES, multiplier=Decimal("1.2"), floor=Decimal(400)),
            [(-500, 480), (-3000, 480), (-3300, 480)],
        ),
    ],
)
def test_outlier_bound_uses_interpolated_median_for_even_counts(spark, rules, expected):
    amounts = [-100, -200, -300, -500, -3000, -3300, None]
    rows = [
        (1, 2026, n, None, None, None, "Food", "Expense", amount and Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    schema = (
        "household_id bigint, year int, line_no bigint, txn_date date, account string, description string, "
        "category string, txn_type string, amount decimal(18,2)"
    )
    flagged_df = outliers.find_abnormal_transactions(
        create_local_df(spark, rows, schema), rules
    )
    assert_same_rows(flagged_df.select("amount", "bound"), expected)


def test_budget_update_counts_each_amount_once_and_preserves_other_cells(
    spark, tmp_path
):
    sheet = [
        ["Line", "Notes", None],
        ["Dining", "weekly"],
        ["DINING"],
        ["Others"],
        ["Total"],
        ["Hobbies", "some day"],
    ]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=household.loaded_export(
            1, text=household.TRANSACTIONS + "2025-12-31,Card,Bar,Restaurants,-1\n"
        ),
        category_types=household.build_reference_tables()["category_types"],
        budget_aliases=[
            (1, 1, "Restaurants", "dining"),
            (1, 2, "Groceries", "Nowhere"),
        ],
        budget_sheets=[
            (1, "Expense", row_no, cells) for row_no, cells in enumerate(sheet, 1)
        ],
    )
    assert [
        cells
        for *_, cells in sorted(
            collect_rows(budget.updated_budget_sheets(spark, data_dir))
        )
    ] == [
        ["Line", "Notes", "2026"],
        ["Dining", "weekly", "60.00"],
        ["DINING", None, "0.00"],
        ["Others", None, "7850.01"],
        ["Total", None, "7910.01"],
        ["Hobbies", "some day"],
    ]


def test_budget_update_only_overwrites_amounts_for_years_with_transactions(
    spark, large_sample_dir
):
    before = {
        row[:3]: row[3] or []
        for row in read_table_rows(large_sample_dir, "budget_sheets")
    }
    after = {
        row[:3]: row[3]
        for row in collect_rows(budget.updated_budget_sheets(spark, large_sample_dir))
    }
    household_years = {
        (row[0], str(row[1]))
        for row in collect_rows(Spending(spark, large_sample_dir).years)
    }
    changed_cells = [
        (key, column, cell)
        for key, cells in before.items()
        for column, cell in enumerate(cells)
        if (cell or "").strip() and after[key][column] != cell
    ]
    assert changed_cells and after.keys() == before.keys()
    for (household_id, sheet, _), column, cell in changed_cells:
        assert (
            household_id,
            before[household_id, sheet, 1][column].strip(),
        ) in household_years and not cell.startswith("=")


def test_budget_update_round_trips_to_ledger_and_is_idempotent(spark, rough_dir):
    updated_sheets = collect_rows(budget.updated_budget_sheets(spark, rough_dir))
    ledger = [
        row[:-1] for row in run_sql_definition(rough_dir, "backfill_budget_years")
    ]
    assert sorted(
        run_sql_definition(
            rough_dir, "read_budget_ledger", budget_sheets=updated_sheets
        )
    ) == sorted(ledger)
    assert (
        run_sql_definition(
            rough_dir, "budget_update_review", budget_sheets=updated_sheets
        )
        == []
    )


def test_close_before_panel_month_end_counts_only_on_per_symbol_calendar(
    spark, tmp_path
):
    closes = [
        ("AAA", "2025-02-28", 110),
        ("AAA", "2025-03-31", 99),
        ("BBB", "2025-02-28", 50),
        ("BBB", "2025-03-28", 60),
    ]
    data_dir = write_tables(
        tmp_path,
        daily_prices=[(*close, DAY) for close in closes],
        watchlists=[(1, "AAA"), (1, "BBB")],
    )
    pipeline = Market(spark, data_dir)
    for price_col, expected in {"close": 0, "own_close": 0.2}.items():
        monthly_df = (
            returns.monthly_returns(pipeline.month_ends, price_col)
            .filter("symbol = 'BBB'")
            .drop("symbol")
        )
        assert_same_rows(
            monthly_df, [(date(2025, 2, 28), None), (date(2025, 3, 31), expected)]
        )
    expected_pair_stats = [
        (a, b, 1, None, None) for a in ("AAA", "BBB") for b in ("AAA", "BBB")
    ]
    assert_same_rows(pairs.symmetrize_pairs(pipeline.pair_stats), expected_pair_stats)


def test_parquet_scans_use_predicate_pushdown_and_column_pruning(
    spark, rough_dir, capsys
):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    assert "GreaterThanOrEqual(price_date,2002-01-01)" in get_query_plan(
        market.scan_prices(spark, rough_dir)
    )
    assert "LessThanOrEqual(ex_date,2025-12-31)" in get_query_plan(
        market.prior_year_dividends(spark, rough_dir)
    )
    pipeline = Spending(spark, rough_dir)
    assert "LessThan(amount,-2000.00)" in get_query_plan(
        outliers.filter_above_floor(pipeline.tagged)
    )
    assert "description" not in get_query_plan(pipeline.pivot)


def test_prices_are_scanned_and_shuffled_once_without_broadcast_joins(
    spark, rough_dir, capsys
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        daily_returns_df = market.daily_returns(spark, rough_dir)
        daily_returns_df.collect()
        daily_returns_df.explain()
    plan_lines = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    assert sum("FileScan" in line and "close#" in line for line in plan_lines) == 1
    # One shuffle by symbol for the watchlists and one for the prices.
    assert sum("- Exchange hashpartitioning(symbol" in line for line in plan_lines) == 2


@pytest.mark.parametrize(
    "name", ["read_sectioned_positions", "read_income_report", "read_mapping"]
)
def test_splitting_files_into_chunks_does_not_change_parsed_rows(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr(inbox, "LINES_PER_RUN", 2)
    assert_same_rows(
        getattr(inbox_queries, name)(spark, rough_dir),
        getattr(inbox_model, name)(rough_dir),
    )
