"""Test that a refresh minimizes data movement and that its fast paths preserve results. All test data is synthetic."""

import re
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col

from hearthbook.functions import csv
from hearthbook.jobs.budget import write_budget_ledger
from hearthbook.plans.books import DownloadedBudgetPipeline, Sheets
from hearthbook.sources import inbox, transaction_files
from hearthbook.toolkit.frames import create_local_df
from tests import household
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_rows,
    watching_actions,
    write_tables,
)


def test_updating_one_ledger_year_does_not_join_or_copy_other_years(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data",
        inbox_files=household.drop_folder(1),
        **household.build_reference_tables(1, 2),
    )
    executed_dfs = []
    with watching_actions(executed_dfs.append):
        ledger_df = write_budget_ledger(out, DownloadedBudgetPipeline(spark, data_dir))
    year_counts_df = ledger_df.groupBy("household_id", "year", "updated").count()
    assert_same_rows(
        year_counts_df, [(1, 2025, False, 7), (1, 2026, True, 7), (2, 2025, False, 7)]
    )
    assert (
        sum(
            df.filter("NOT updated").count()
            for df in executed_dfs
            if "updated" in df.columns
        )
        == 14
    )
    assert not [
        df
        for df in executed_dfs
        if "FullOuter" in df._jdf.queryExecution().executedPlan().toString()
    ]


def test_record_numbers_are_preserved_across_chunks(spark, monkeypatch):
    files_df = make_input_df(
        spark,
        "inbox_files",
        household.drop_folder(1) + household.drop_folder(2, transactions=""),
    )
    single_chunk_rows = collect_rows(transaction_files.parse_records(files_df))
    monkeypatch.setattr(inbox, "LINES_PER_RUN", 3)
    records_df = transaction_files.parse_records(files_df)
    assert_same_rows(records_df, single_chunk_rows)
    assert_same_rows(
        records_df.select("household_id", "line_no"),
        [*[(1, n) for n in range(14)], (2, 0)],
    )


def test_split_records_matches_csv_grammar_for_all_short_inputs(spark):
    field_pattern = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
    record_pattern = re.compile(rf"({field_pattern}(?:,{field_pattern})*+)(?:\r?\n|\Z)")
    texts = [
        ("".join(chars),)
        for length in range(7)
        for chars in product('a,"\r\n', repeat=length)
    ]
    actual = dict(
        collect_rows(
            create_local_df(spark, texts, "text string"),
            "text",
            csv.split_records(col("text")),
        )
    )
    assert actual == {
        text: [line for line in record_pattern.findall(text) if line.strip()]
        for (text,) in texts
    }


def test_edge_case_amount_cells_are_fully_validated(spark, tmp_path):
    valid_amounts = {
        "1.005": Decimal("1.01"),
        "-2 ": -2,
        "3\xa0": 3,
        " +4.": 4,
        "5\v": 5,
        "": 0,
        " ": 0,
        None: 0,
    }
    cells = [*valid_amounts, "1,000", ",", "1e3", "-", "9" * 17, "٣"]
    rows = [(n, "Expense", 1, ["Line", "2025"]) for n in range(len(cells))]
    rows += [(n, "Expense", 2, ["Rent", cell]) for n, cell in enumerate(cells)]
    pipeline = Sheets(spark, write_tables(tmp_path, budget_sheets=rows))
    assert_same_rows(
        pipeline.ledger.select("household_id", "amount"),
        list(enumerate(valid_amounts.values())),
    )
    assert pipeline.layouts.filter("status = 'bad_amount'").count() == len(cells) - len(
        valid_amounts
    )
