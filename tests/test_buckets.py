"""Transactions bucketed by household produce the same results without a shuffle."""

import re
from pathlib import Path

import pytest

from hearthbook.jobs import loading, outputs, reports
from hearthbook.operators.transactions import build_transaction_register
from hearthbook.plans import budget, spending
from hearthbook.plans.books import Spending
from hearthbook.sources import buckets
from tests import household
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql_definition,
    watching_actions,
    write_tables,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(spark, rough_dir, tmp_path_factory):
    """Create a bucketed store that is not registered in this session's catalog, as if another application wrote it."""
    store_dir = str(tmp_path_factory.mktemp("store") / "it's here")
    reports.bucket_transactions(spark, rough_dir, store_dir)
    for table in spark.catalog.listTables(pattern="hearthbook_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return store_dir


def test_pivot_and_register_require_no_shuffle(spark, rough_dir, store):
    pipeline = Spending(spark, rough_dir, store_dir=store)
    register_df = build_transaction_register(pipeline.tagged, pipeline.year_sizes)
    assert "Exchange" not in get_executed_plan(pipeline.pivot) + get_executed_plan(
        register_df
    )
    assert_same_rows(
        register_df, run_sql_definition(rough_dir, "write_transaction_report")
    )


def test_household_filter_prunes_to_one_single_file_bucket(spark, rough_dir, store):
    expected = run_sql_definition(rough_dir, "monthly_pivot")
    pivot_df = Spending(
        spark, rough_dir, store_dir=store, household_id=expected[0][0]
    ).pivot
    (n_buckets,) = set(
        re.findall(r"SelectedBucketsCount: 1 out of (\d+)", get_executed_plan(pivot_df))
    )
    assert len(list(Path(store).rglob("*.parquet"))) <= int(n_buckets)
    assert_same_rows(
        pivot_df.select(pivot_df.columns[:-3]),
        [row for row in expected if row[0] == expected[0][0]],
    )


def test_queries_read_from_given_store_instead_of_raw_transactions(
    spark, rough_dir, store
):
    input_files = set()
    with watching_actions(lambda df: input_files.update(df.inputFiles())):
        for query in (
            spending.monthly_summary,
            spending.abnormal_transactions,
            budget.budget_rollup,
        ):
            assert_same_rows(
                query(spark, rough_dir, store),
                run_sql_definition(rough_dir, query.__name__),
            )
    assert not [file for file in input_files if "bank_transactions" in file]
    with pytest.raises(FileNotFoundError):
        spending.monthly_summary(spark, rough_dir, store_dir=rough_dir)


def test_oversized_household_is_written_to_separate_partition(
    spark, rough_dir, out, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    assert_same_rows(
        reports.bucket_transactions(spark, rough_dir, out),
        run_sql_definition(rough_dir, "monthly_pivot"),
    )
    assert list(Path(out).rglob("large_households/household_id=*"))


def test_merged_exports_are_opt_in_and_other_stored_households_are_preserved(
    spark, tmp_path, out
):
    newer_files = household.drop_folder(
        1, day=2, transactions=household.TRANSACTIONS.replace("-3000.00", "-1.00")
    )
    data_dir = write_tables(
        tmp_path, bank_transactions=household.loaded_export(1), inbox_files=newer_files
    )
    loading.merge_transaction_exports(spark, data_dir, output_dir=data_dir)
    assert outputs.CURRENT_TRANSACTIONS.exists(spark, data_dir)
    assert_same_rows(
        reports.tag_transactions(spark, data_dir),
        run_sql_definition(data_dir, "tag_transactions"),
    )
    both_exports = household.loaded_export(1) + household.loaded_export(2)
    reports.bucket_transactions(
        spark, write_tables(tmp_path / "earlier", bank_transactions=both_exports), out
    )
    merged_df = reports.bucket_transactions(spark, data_dir, out, merged_dir=data_dir)
    assert dict(
        collect_rows(merged_df.filter("category = 'Mystery'"), "household_id", "total")
    ) == {1: -1, 2: -3_000}
