"""Test that streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from hearthbook.streaming import portfolio, prices, transactions
from tests import household, inbox_model
from tests.rough_data import generate_dirty_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    run_sql_definition,
    fail_after_merge,
    write_tables,
)

STREAMS = [
    (
        transactions.stream_monthly_totals,
        transactions.MONTHLY_TOTALS,
        ["bank_transactions"],
    ),
    (
        transactions.stream_large_transactions,
        transactions.LARGE_TRANSACTIONS,
        ["bank_transactions"],
    ),
    (prices.stream_month_end_closes, prices.MONTH_END_CLOSES, ["daily_prices"]),
    (
        portfolio.stream_download_pairs,
        portfolio.DOWNLOAD_PAIRS,
        ["position_lines", "income_lines"],
    ),
]


@pytest.mark.parametrize(
    ("stream", "table", "inputs"), STREAMS, ids=[table.name for _, table, _ in STREAMS]
)
def test_stream_matches_batch_result_after_out_of_order_input_and_replay(
    spark, tmp_path, out, stream, table, inputs
):
    tables = generate_dirty_tables(seed=2)
    append_parquet_file(tmp_path, "category_types", tables["category_types"])
    for name in inputs:
        rows = random.Random(0).sample(tables[name], len(tables[name]))
        for batch in (rows[:60], rows[60 : len(rows) // 2], rows[len(rows) // 2 :]):
            append_parquet_file(tmp_path, name, batch)

    with fail_after_merge(table, writes=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        stream(spark, str(tmp_path), out, files_per_batch=1)
    assert_same_rows(
        stream(spark, str(tmp_path), out, files_per_batch=1),
        run_sql_definition(tmp_path, stream.__name__),
    )


def test_late_invalid_row_restores_previous_export_or_clears_household(
    spark, tmp_path, out
):
    newer_rows = (
        household.loaded_export(1, "2026-05-01")[:1]
        + household.loaded_export(2, "2026-05-01")[:1]
    )
    data_dir = write_tables(
        tmp_path, bank_transactions=household.loaded_export(1) + newer_rows
    )

    def run_stream_and_count():
        return (
            transactions.stream_monthly_totals(spark, data_dir, out)
            .groupBy("household_id")
            .sum("txn_count")
        )

    assert_same_rows(run_stream_and_count(), [(1, 1), (2, 1)])
    append_parquet_file(
        data_dir,
        "bank_transactions",
        [(*line[:3], 2, "soon", *line[5:]) for line in newer_rows],
    )
    assert_same_rows(run_stream_and_count(), [(1, 13)])


def test_holdings_update_incrementally_from_latest_files(spark, tmp_path, out):
    initial_files = household.drop_folder(1, day=5, only=["primary"])
    initial_files += [
        file
        for household_id in (2, 3, 4, 5)
        for file in household.drop_folder(household_id, day=5)
    ]
    data_dir = write_tables(
        tmp_path,
        inbox_files=initial_files,
        **household.build_reference_tables(1, 2, 3, 4, 5)
    )
    assert_same_rows(
        portfolio.stream_portfolio_sync(spark, data_dir, out),
        inbox_model.portfolio_sync(data_dir),
    )

    late_income_files = household.drop_folder(1, day=5, only=["income"])
    stale_files = household.drop_folder(2, day=2, primary="")
    invalid_files = household.drop_folder(3, day=9, only=["secondary"], secondary="")
    custom_mapping_files = [
        (
            1,
            4,
            "asset_allocation_mapping.csv",
            "2026-01-01",
            "Symbol,Allocation\nCCC,gold\n",
        )
    ]
    append_parquet_file(
        data_dir,
        "inbox_files",
        late_income_files + stale_files + invalid_files + custom_mapping_files,
    )
    with fail_after_merge(portfolio.ACTIVE_FILES), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        portfolio.stream_portfolio_sync(spark, data_dir, out)
    assert_same_rows(
        portfolio.stream_portfolio_sync(spark, data_dir, out),
        inbox_model.portfolio_sync(data_dir),
    )
    failed_df = portfolio.LIVE_STATUS.read(spark, out).filter("status <> 'done'")
    assert collect_rows(failed_df) == [(3, "invalid_input", "secondary", "empty")]
