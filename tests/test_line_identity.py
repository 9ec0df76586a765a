"""Tests that booked amounts stay mapped to their budget lines when the sheet is edited."""

import random
from collections import defaultdict
from decimal import Decimal

from hearthbook.jobs import budget, outputs, pages
from hearthbook.operators import line_identity
from hearthbook.toolkit import ranking
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import materialize
from tests import household
from tests.support import assert_same_rows, collect_rows, write_tables

LABELS = ["Food", "food", "Rent", "Rent", "Pets", "Others", "others", "CAFÉ", "café"]


def reference_carry_over(booked_rows, lines):
    """Map a sheet's booked year (row_no, label, amount) onto lines (row_no, label), matching by label in row order."""
    queues_by_label = defaultdict(list)
    amounts = dict.fromkeys(sorted(lines), 0)
    for line in sorted(lines):
        queues_by_label[line[1].lower()].append(line)
    first_by_label = {label: queue[0] for label, queue in queues_by_label.items()}
    fallback_line = min(
        (line for line in lines if line[1] == "Others"), default=(0, None)
    )
    for _, label, amount in sorted(booked_rows):
        key = (label or "").lower()
        line = (
            queues_by_label[key].pop(0)
            if queues_by_label[key]
            else first_by_label.get(key, fallback_line)
        )
        amounts[line] = amounts.get(line, 0) + amount
    return [(*line, amount) for line, amount in amounts.items() if line[0] or amount]


def ledger(spark, rows):
    return create_local_df(spark, rows, outputs.LEDGER.schema)


def make_budget_lines_df(spark, sheets):
    rows = [
        (household_id, "Expense", *line)
        for household_id, lines in sheets.items()
        for line in lines
    ]
    return create_local_df(spark, rows, outputs.BUDGET_LINES.schema)


def cells(booked_years):
    return [
        (n, "Expense", row_no, year, *entry, True)
        for (n, year), rows in booked_years.items()
        for row_no, *entry in rows
    ]


def test_random_edits_match_reference_model_and_merge_is_idempotent(spark, monkeypatch):
    rng = random.Random(1)

    def generate_lines(household_id):
        length = 900 if household_id == 0 else rng.randint(0, 8)
        return list(
            zip(rng.sample(range(2, 2_000), length), rng.choices(LABELS, k=length))
        )

    sheets = {household_id: generate_lines(household_id) for household_id in range(150)}
    booked_years = {
        (n, year): [(*line, Decimal(rng.randint(-2, 3))) for line in generate_lines(n)]
        for n in sheets
        for year in (1, 2)
    }
    expected = cells(
        {
            key: reference_carry_over(rows, sheets[key[0]])
            for key, rows in booked_years.items()
            if rows
        }
    )
    unbooked_row = (0, "Expense", 2, 3, "Food", Decimal(9), False)
    input_ledger_df = ledger(
        spark, [unbooked_row, (*unbooked_row[:3], 1, *unbooked_row[4:])]
    )
    current_lines_df = make_budget_lines_df(spark, sheets)
    for booked_rows in (expected, cells(booked_years)):
        aligned_df = materialize(
            line_identity.align_lines(ledger(spark, booked_rows), current_lines_df)
        )
        assert_same_rows(
            line_identity.carry_booked_years(
                input_ledger_df, aligned_df, current_lines_df
            ),
            [*expected, unbooked_row],
        )
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 100)


def test_only_lines_replaced_in_place_count_as_renamed(spark):
    # Each case is (old sheet, new sheet, expected labels of the booked lines); each letter is one budget line.
    edits = [
        ("abc", "axc", "axc"),
        ("abc", "xyc", "xyc"),
        ("abcd", "cyab", "abcy"),
        ("abc", "acx", "abc"),
        ("abc", "axyc", "abc"),
        ("aab", "axb", "axb"),
        ("abc", "cba", "abc"),
    ]
    booked_years = {
        (n, 2026): [(*line, Decimal(1)) for line in enumerate(edit[0], 2)]
        for n, edit in enumerate(edits)
    }
    current_lines_df = make_budget_lines_df(
        spark, {n: enumerate(edit[1], 2) for n, edit in enumerate(edits)}
    )
    relabeled_df = line_identity.relabel_renamed_lines(
        ledger(spark, cells(booked_years)), current_lines_df
    )
    expected = [
        (n, *line) for n, edit in enumerate(edits) for line in enumerate(edit[2], 2)
    ]
    assert_same_rows(
        relabeled_df.select("household_id", "row_no", "budget_line"), expected
    )


def test_closed_year_stays_mapped_to_its_lines_after_sheet_edit(spark, tmp_path, out):
    def write_inputs(name, labels, year):
        sheet = [
            (1, "Expense", row_no, [label])
            for row_no, label in enumerate(["Line", *labels], 1)
        ]
        files = household.drop_folder(
            1, transactions=household.TRANSACTIONS.replace("2026", year)
        )
        return write_tables(
            tmp_path / name,
            inbox_files=files,
            **household.build_reference_tables(1) | {"budget_sheets": sheet},
        )

    budget.close_budget_year(
        spark,
        write_inputs("first", ["Groceries", "Dining", "Utilities", "Others"], "2026"),
        out,
    )
    edited_dir = write_inputs(
        "edited", ["Pets", "Others", "dining", "Groceries"], "2027"
    )
    budget.close_budget_year(spark, edited_dir, out)
    amounts = {
        "Pets": 0,
        "Others": 2_150,
        "dining": 60,
        "Groceries": Decimal("5700.01"),
    }
    page_df = pages.open_saved_pages(spark, edited_dir, out, "ledger_by_year")
    actual_df = page_df.select(
        "row_no", "budget_line", "year_1", "amount_1", "year_2", "amount_2"
    )
    assert_same_rows(
        actual_df,
        [
            (n, line, 2027, amounts[line], 2026, amounts[line])
            for n, line in enumerate(amounts, 2)
        ],
    )
    unmatched_line = (1, "Expense", 2026, 4, "Utilities", 150, "others", 3, "Others")
    assert collect_rows(outputs.LEFT_OVER_LINES.read(spark, out)) == [unmatched_line]

    renamed_dir = write_inputs("again", ["Groceries", "Eating out", "Utilities"], "")
    carried_df = budget.carry_booked_years(
        spark, renamed_dir, out, follow_renames=True
    ).filter("year = 2026 AND booked")
    expected = [
        (0, None, 2_000),
        (2, "Groceries", amounts["Groceries"]),
        (3, "Eating out", 60),
        (4, "Utilities", 150),
    ]
    assert_same_rows(carried_df.select("row_no", "budget_line", "amount"), expected)
