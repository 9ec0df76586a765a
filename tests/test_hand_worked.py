"""Small synthetic edge cases for each query, checked against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest

from hearthbook.catalog import get_entry_points
from tests.support import assert_same_rows, write_tables

TYPES = {
    "Food": "Expense",
    "Fuel": "Expense",
    "Rent": "Expense",
    "Pay": "Income",
    "Move": "Transfer",
}
OTHER = "Other/Unmapped"


def positions(household, broker, exported_at, *lines):
    """Build `position_lines` rows from (account, symbol, quantity, value, cost) tuples."""
    return [
        (household, broker, exported_at, n, *line[:2], "", *line[2:])
        for n, line in enumerate(lines, 1)
    ]


def export(*lines, household=1, exported_at="2026-09-01"):
    """Build `bank_transactions` rows from `date,account,description,category,amount` CSV lines."""
    return [
        (household, "t.csv", exported_at, n, *line.split(","))
        for n, line in enumerate(lines, 1)
    ]


def sheet(household, name, *rows, first_row=1):
    return [
        (household, name, row_no, row.split(","))
        for row_no, row in enumerate(rows, first_row)
    ]


def make_spending_tables(*exports):
    lines = [line for lines in exports for line in lines]
    return {
        "bank_transactions": lines,
        "category_types": [(*entry, n) for n, entry in enumerate(TYPES.items())],
    }


def sep(day):
    return date(2026, 9, day)


def jan(day):
    return date(2026, 1, day)


def a_week_of_two_brokers():
    friday, sunday, tuesday, wednesday = (
        datetime(2026, 9, day, 10) for day in (25, 27, 29, 30)
    )
    total = ("Joint", "Positions Total", "--")
    cash = ("Joint", "Cash & Cash Investments", "--", 180, "--")
    friday_lines = [
        ("Joint", "AAA", 10, 1000, 800),
        ("Joint", "OLD", 5, 50, 50),
        (*total, 1050, "--"),
    ]
    tuesday_lines = [
        ("Joint", "AAA", 12, 1320, 1020),
        cash,
        (*total, "$1,500.01", "--"),
        ("Roth", "BBB", -10, "(100)", -80),
    ]
    pension_lines = [("Pension", "SOXX", 2, 400, 300), ("Pension", "ccc", 4, 200, 200)]
    closes = [
        ("AAA", sep(24), 100),
        ("AAA", sep(29), 110),
        ("AAA", sep(30), 0),
        ("AAA", "2026-10-01", 999),
    ]
    closes += [("SOXX", sep(24), 200), ("SOXX", sep(25), 201), ("BBB", sep(30), 12)]
    tables = {
        "position_lines": [
            *positions(1, "primary", friday, *friday_lines),
            *positions(1, "primary", tuesday, *tuesday_lines),
            *positions(1, "secondary", sunday, *pension_lines),
        ],
        "income_lines": [
            (1, friday + timedelta(hours=24, seconds=1), 1, "Joint", "AAA", 1),
            (1, wednesday, 1, "JOINT", "AAA", 66),
            (1, wednesday, 2, "Joint", "ZZZ", 0),
            (1, wednesday, 3, "Trust", "AAA", 7),
            (2, wednesday, 1, "Joint", "AAA", 9),
        ],
        "account_filters": [(1, "pension")],
        "allocation_map": [("AAA", "stock", 1), ("BBB", None, 2), ("CCC", "bond", 3)],
        "daily_prices": [(*close, "2026-10-02") for close in closes],
        "dividend_payments": [
            ("AAA", "2025-12-31", 2),
            ("AAA", "2026-01-01", 9),
            ("BBB", "2025-06-01", 1),
        ]
        + [("ccc", "2025-01-01", 0.5)] * 2,
        "budget_sheets": sheet(1, "Expense", "Line,2025", "Food,400")
        + sheet(3, "Expense", "Line,2025", "Food,10"),
    }
    return tables, {
        "reconcile_position_totals": [
            (1, friday, "Joint", 1050, 1050, 0, "match"),
            (
                1,
                tuesday,
                "Joint",
                Decimal("1500.01"),
                1500,
                Decimal("-0.01"),
                "mismatch",
            ),
            (1, tuesday, "Roth", None, -100, None, "no_total"),
        ],
        "unmatched_income": [
            (1, "joint", "ZZZ", 1, 0, "symbol_not_held"),
            (1, "trust", "AAA", 1, 7, "unknown_account"),
            (2, "joint", "AAA", 1, 9, "no_positions"),
        ],
        "unmapped_symbols": [
            ("ccc", 1, 200, "other_case", 1),
            ("BBB", 1, -100, "no_label", 2),
        ],
        "audit_cash_rule": [("SOXX", 1, 1, 400)],
        "account_type_summary": [
            (1, "Investment", "Stock", 1320, 300, 66, 5, 66),
            (1, "Investment", "Bond", 180, 0, 0, 0, 9),
            (1, "Roth", OTHER, -100, -20, 0, 0, -5),
            (1, "IRA", "Bond", 400, 100, 12, 3, 20),
            (1, "IRA", OTHER, 200, 0, 0, 0, 10),
        ],
        "portfolio_value_history": [
            (1, sep(25), 1050, 850, 200, None),
            (1, sep(27), 1650, 1350, 300, 600),
            (1, sep(29), 2000, 1620, 380, 350),
        ],
        "position_changes": [
            (1, "primary", tuesday, "Joint", "AAA", friday, "increased", 10, 12),
            (1, "primary", tuesday, "Joint", "OLD", friday, "closed", 5, 0),
            (1, "primary", tuesday, "Roth", "BBB", friday, "opened", 0, -10),
        ],
        "portfolio_performance": [
            (1, "primary", tuesday, friday, 1050, 1400, 1150, 250, 1150 / 1050)
        ],
        "revalue_holdings": [
            (1, "AAA", "Joint", "", 12, 1320, sep(29), 110, 1320),
            (1, "BBB", "Roth", "", -10, -100, sep(30), 12, -120),
            (1, "CASH", "Joint", "", 0, 180, None, None, 180),
            (1, "CASH", "Pension", "", 2, 400, None, None, 400),
            (1, "ccc", "Pension", "", 4, 200, None, None, 200),
        ],
        "daily_portfolio_value": [
            (1, sep(25), 1050, 1, 1),
            (1, sep(28), 1650, 1, 3),
            (1, sep(29), 2000, 1, 4),
            (1, sep(30), 1980, 2, 3),
        ],
        "dividend_income_check": [
            (1, "AAA", 12, 66, 2, 24, False),
            (1, "BBB", -10, 0, 1, -10, False),
            (1, "ccc", 4, 0, 1, 4, True),
        ],
        "household_overview": [
            (1, 2000, 78, 400, 5, 19.5),
            (3, None, None, 10, None, None),
        ],
        "stream_download_pairs": [
            (1, friday, None, False),
            (1, tuesday, wednesday, True),
        ],
    }


def two_years_of_zigzag():
    """Build a scenario where ZIG alternates between +25% and -20%, so its monthly returns are 0.025 +/- 0.225."""
    month_ends = [
        date(2024 + month // 12, month % 12 + 1, 1) - timedelta(1)
        for month in range(1, 26)
    ]
    closes = [("ZIG", day, (100, 125)[n % 2], day) for n, day in enumerate(month_ends)]
    holdings = [
        ("Joint", "ZIG", 3, 300, 1),
        ("Joint", "FLAT", 1, 100, 1),
        ("Joint", "UNPRICED", 1, 50, 1),
    ]
    history = zip(month_ends, [100, 1000, 0, 50, -100])
    tables = {
        "daily_prices": closes + [("FLAT", day, 100, day) for day in month_ends],
        "watchlists": [(1, "ZIG"), (1, "FLAT")],
        "position_lines": positions(1, "primary", "2026-09-01", *holdings)
        + [
            line
            for day, value in history
            for line in positions(2, "primary", day, ("Joint", "ZIG", 1, value, 1))
        ],
        "income_lines": [
            (household, "2026-09-01", 1, "Joint", "ZIG", 1) for household in (1, 2)
        ],
    }
    full_window_stats = {"ZIG": (0.025, 0.225 * (12 / 11) ** 0.5), "FLAT": (0, 0)}
    timestamps = [datetime.fromisoformat(str(day)) for day in month_ends]
    periods = [
        (100, 1000, 125, 875, 1.25),
        (1000, 0, 800, -800, 1),
        (0, 50, 0, 50, 1),
        (50, -100, 40, -140, 0.8),
    ]
    return tables, {
        "rolling_volatility": [
            (symbol, day, min(n, 12), *(stats if n >= 12 else (None, None)))
            for symbol, stats in full_window_stats.items()
            for n, day in enumerate(month_ends)
        ],
        "portfolio_risk": [
            (1, 2, 400, 0.75 * 0.025, 0.75 * 0.225 * (24 / 23) ** 0.5),
            (2, 0, 0, None, None),
        ],
        "portfolio_performance": [
            (2, "primary", timestamps[n + 1], timestamps[n], *row)
            for n, row in enumerate(periods)
        ],
    }


def five_trading_days():
    closes = {
        "AAA": {5: 100, 6: 80, 9: 100, 12: 80, 13: 0},
        "BBB": {5: 50, 12: 55},
        "CCC": {12: 0, 13: 5},
    }
    rows = [
        (symbol, jan(day), close)
        for symbol, series in closes.items()
        for day, close in series.items()
    ]
    # Dividend cases: on the first price date, two between price dates, equal to the previous close,
    # on the last price date, and after it.
    payments = [(5, 1), (7, 4), (7, 4), (9, -3), (12, 100), (13, 40), (14, 1)]
    tables = {
        "daily_prices": [
            (*row, "2026-02-01") for row in [*rows, ("UNWATCHED", jan(7), 1)]
        ],
        "watchlists": [(1, symbol) for symbol in closes],
        "dividend_payments": [("AAA", jan(day), amount) for day, amount in payments],
    }
    adjustments = [(0, 0.45), (0, 0.45), (8, 0.5), (100, 0.5), (40, 1), *[(0, 1)] * 4]
    returns = [None, -0.2, 0.25, -0.2, -1, None, 0.1, None, None]
    return tables, {
        "daily_returns": [
            (*row, False, daily_return) for row, daily_return in zip(rows, returns)
        ]
        + [
            ("BBB", jan(6), 50, True, 0),
            ("BBB", jan(9), 50, True, 0),
            ("BBB", jan(13), 55, True, 0),
        ],
        "price_gaps": [
            ("BBB", jan(6), jan(9), 2, False),
            ("BBB", jan(13), jan(13), 1, True),
        ],
        "max_drawdown": [
            ("AAA", -0.2, jan(5), jan(6), jan(9)),
            ("BBB", 0, *[None] * 3),
            ("CCC", 0, *[None] * 3),
        ],
        "dividend_adjusted_prices": [
            (*row, dividend, factor, row[2] * factor)
            for row, (dividend, factor) in zip(rows, adjustments)
        ],
    }


def untidy_sheets():
    header = "Line,2026,2019,2021,2022,2024,2025"
    sheets = [
        *sheet(
            1,
            "Expense",
            header,
            " Food ,30,1,2,3,4,5",
            "Rent,9",
            "food",
            "Fuel,1",
            "TOTAL,=SUM(B2:B5)",
            "Stray,x",
        ),
        *sheet(1, "Income", "Line,2025", "Pay,50", "Others"),
        *sheet(2, "Expense", "Food,1", first_row=2),
        *sheet(3, "Expense", "Line,2025,2025"),
        *sheet(3, "Income", "Line,2025", "Pay,plenty"),
    ]
    lines = export(
        "2026-01-05,Card,Shop,Food,-30",
        "2026-01-06,Card,Pump,Fuel,-6",
        "2026-01-07,Bank,Firm,Pay,120",
    )
    zero_years = (2025, 0, 2024, 0, 2022, 0, 2021, 0)
    null_years = (None,) * 8
    null_stats = (None,) * 6
    return make_spending_tables(lines) | {"budget_sheets": sheets}, {
        "ledger_by_year": [
            (1, "Expense", 2, "Food", 2026, 30, 2025, 5, 2024, 4, 2022, 3, 2021, 2),
            (1, "Expense", 3, "Rent", 2026, 9, *zero_years),
            (1, "Expense", 4, "food", 2026, 0, *zero_years),
            (1, "Expense", 5, "Fuel", 2026, 1, *zero_years),
            (1, "Income", 2, "Pay", 2025, 50, *null_years),
            (1, "Income", 3, "Others", 2025, 0, *null_years),
        ],
        "latest_year_review": [(1, 2026, 120, 36, 84, 70)],
        "budget_update_review": [
            (1, "Expense", 3, 2026, "Rent", "zeroed", 9, 0, -9),
            (1, "Expense", 5, 2026, "Fuel", "changed", 1, 6, 5),
            (1, "Income", 2, 2026, "Pay", "added", None, 120, 120),
            (1, "Income", 3, 2026, "Others", "added", None, 0, 0),
        ],
        "validate_budget_sheets": [
            (1, "Expense", "ok", 4, 6, True, False, 1, 1),
            (1, "Income", "ok", 2, 1, False, True, 0, 0),
            (2, "Expense", "no_header", *null_stats),
            (2, "Income", "missing", *null_stats),
            (3, "Expense", "repeated_year", *null_stats),
            (3, "Income", "bad_amount", *null_stats),
        ],
    }


def a_month_leaves_the_trailing_year():
    first = export(
        "2025-01-05,Bank,Firm,Pay,100",
        "2025-01-31,Card,Shop,Food,-40",
        exported_at="2025-12-31",
    )
    second = export(
        "2026-01-05,Bank,Firm,Pay,200",
        "2026-01-06,Card,Shop,Food,-60",
        "2026-01-07,Card,Shop,Food,10",
    )
    empty_months = [(1, date(2025, month, 1), 0, 0, 0, 0, 60) for month in range(2, 13)]
    expected = [
        (1, date(2025, 1, 1), 100, 40, 60, 60, 60),
        *empty_months,
        (1, jan(1), 200, 50, 150, 75, 75),
    ]
    return make_spending_tables(first, second), {"monthly_cash_flow": expected}


def the_cutoff_day_counts_in_both_years():
    first = export(
        "2025-03-10,Card,Shop,Food,-20",
        "2025-03-11,Card,Shop,Food,-99",
        exported_at="2025-12-31",
    )
    second = export(
        "2026-01-01,Bank,Flat,Rent,-5",
        "2026-02-01,Card,Shop,Food,-30",
        "2026-03-10,Bank,Firm,Pay,1",
    )
    cutoff = date(2026, 3, 10)
    expected = [(1, "Food", cutoff, 30, 20, 10, 50), (1, "Rent", cutoff, 5, 0, 5, None)]
    return make_spending_tables(first, second), {"year_to_date_comparison": expected}


def a_third_copy_arrives_late():
    first = export(
        *["2026-01-05,Card,Shop,Food,-1"] * 2,
        "2026-01-06,Card,Voided,Food,-4",
        exported_at="2026-02-01",
    )
    duplicates = ["01/05/2026,Card,Shop,Food,-1"] * 2 + ["2026-01-05,Card,Shop,Fuel,-1"]
    second = export(
        "2026-02-01,Card,New,Food,-10",
        *duplicates,
        *["2026-02-02,Card,Refund,Food,2"] * 2,
    )
    return make_spending_tables(first, second), {
        "export_revisions": [
            (
                1,
                "t.csv",
                datetime(2026, 9, 1),
                2026,
                datetime(2026, 2, 1),
                2,
                4,
                1,
                1,
                -3,
            )
        ],
        "duplicate_charges": [(1, 2026, 2, jan(5), "Card", "Shop", -1, 3, 2)],
    }


def exactly_four_gaps_in_five_are_monthly():
    gaps_by_payee = {
        "The GYM": [26, 35, 30, 30, 36, 0],
        "Bar": [25, 30, 30, 30],
        "Tax": [30, 30],
    }
    lines = [
        f"{jan(1) + timedelta(days)},Card,{payee} #{days},Food,-10"
        for payee, gaps in gaps_by_payee.items()
        for days in accumulate(gaps, initial=0)
    ]
    return make_spending_tables(export(*lines)), {
        "recurring_charges": [(1, "the gym", 6, jan(1), date(2026, 6, 7), 70, 20)]
    }


def transfers_match_within_three_days_in_one_round():
    # (day, account, amount). Cases: three days apart, four days apart, two debits competing for one credit,
    # and both legs in the same account.
    transfers = [(1, "A", -10), (4, "B", 10), (1, "A", -20), (5, "B", 20)]
    transfers += [
        (1, "A", -30),
        (2, "A", -30),
        (2, "B", 30),
        (3, "B", 30),
        (1, "A", -40),
        (1, "A", 40),
    ]
    lines = export(
        *[
            f"{jan(day)},{account},Transfer,Move,{amount}"
            for day, account, amount in transfers
        ]
    )
    unmatched = [
        (1, 2026, line_no, jan(1), amount, *[None] * 3)
        for line_no, amount in [(3, -20), (5, -30), (9, -40)]
    ]
    matched = [
        (1, 2026, 1, jan(1), -10, 2026, 2, 3),
        (1, 2026, 6, jan(2), -30, 2026, 7, 0),
    ]
    return make_spending_tables(lines), {"match_transfers": matched + unmatched}


def spellings_up_to_two_edits_away():
    lines = export(
        *[
            f"2026-01-05,Card,Shop,{name},-1"
            for name in ("FOOD", "FOOD", "Foel", "Foul", "Foodies", "nan")
        ]
    )
    suggestions = [
        ("FOOD", 2, 1, "Food", "Expense", 0),
        ("Foel", 1, 1, "Fuel", "Expense", 1),
        ("Foul", 1, 1, "Food", "Expense", 2),
        ("Foodies", 1, 1, None, None, None),
    ]
    return make_spending_tables(lines), {"suggest_category_matches": suggestions}


def tied_peers_and_a_lone_one():
    spending = [("Food", 10), ("Food", 10), ("Food", 25), ("Food", 40), ("Rent", 5)]
    exports = [
        export(f"2026-01-05,Card,Shop,{name},-{amount}", household=n)
        for n, (name, amount) in enumerate(spending)
    ]
    peer_stats = [
        (4, 17.5, 0),
        (4, 17.5, 0),
        (4, 17.5, 200 / 3),
        (4, 17.5, 100),
        (1, 5, 0),
    ]
    ranks = [(n, 2026, *spending[n], *stats) for n, stats in enumerate(peer_stats)]
    return make_spending_tables(*exports), {"peer_spending_ranks": ranks}


SCENARIOS = [
    a_week_of_two_brokers,
    two_years_of_zigzag,
    five_trading_days,
    untidy_sheets,
    a_month_leaves_the_trailing_year,
    the_cutoff_day_counts_in_both_years,
    a_third_copy_arrives_late,
    exactly_four_gaps_in_five_are_monthly,
    transfers_match_within_three_days_in_one_round,
    spellings_up_to_two_edits_away,
    tied_peers_and_a_lone_one,
]


@pytest.mark.parametrize("scene", SCENARIOS)
def test_results_match_hand_calculated_rows(spark, tmp_path, scene):
    tables, expected = scene()
    data_dir = write_tables(tmp_path, **tables)
    queries = get_entry_points()

    def check_query(name):
        assert_same_rows(queries[name](spark, data_dir), expected[name])

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_query, name) for name in expected}
    assert {
        name: str(future.exception())
        for name, future in futures.items()
        if future.exception()
    } == {}
