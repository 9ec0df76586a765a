"""Test that ranking with one skewed key does not copy or rescan the rows of the other keys."""

import pytest
from pyspark.sql.functions import expr

from hearthbook.toolkit import ranking
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import materialize
from tests.support import assert_same_rows, collect_rows, watching_actions

SIZES_SCHEMA = "key bigint, line_count bigint"


@pytest.fixture(autouse=True)
def small_windows(monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 50)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_materialized_input_is_not_copied_and_only_skewed_keys_are_range_partitioned(
    spark,
):
    input_df = materialize(
        spark.range(200).selectExpr("if(id < 100, 0, id) AS key", "id")
    )
    sizes_df = create_local_df(spark, [(0, 100)], SIZES_SCHEMA)
    input_files = set(input_df.inputFiles())
    scan_dfs = []
    with watching_actions(
        lambda df: scan_dfs.append(df) if input_files & set(df.inputFiles()) else None
    ):
        numbered_df = ranking.add_row_number_per_key(
            input_df, ["key"], ["id"], "no", sizes_df
        )
    assert [scan_df.count() for scan_df in scan_dfs] == [100]
    assert "EqualTo(key,0)" in get_executed_plan(scan_dfs[0])
    assert input_files <= set(numbered_df.inputFiles())
    assert_same_rows(
        numbered_df, [(0, n, n + 1) if n < 100 else (n, n, 1) for n in range(200)]
    )


def test_overestimated_key_size_skips_range_partitioning(spark):
    input_df = spark.range(20).selectExpr("id % 2 AS key", "id")
    sizes_df = create_local_df(spark, [(0, 100)], SIZES_SCHEMA)
    plans = []
    with watching_actions(lambda df: plans.append(get_executed_plan(df))):
        numbered_rows = collect_rows(
            ranking.add_row_number_per_key(input_df, ["key"], ["id"], "no", sizes_df)
        )
    assert sorted(numbered_rows) == sorted((n % 2, n, n // 2 + 1) for n in range(20))
    assert not [plan for plan in plans if "rangepartitioning" in plan]


@pytest.mark.parametrize(
    "key, keys_in_filter", [("key", 1_000), ("key", 1), ("struct(key)", 1_000)]
)
def test_null_keys_and_duplicate_rows_match_window_row_number(
    spark, monkeypatch, key, keys_in_filter
):
    monkeypatch.setattr(ranking, "MAX_KEYS_IN_FILTER", keys_in_filter)
    counts = {None: 60, 1: 60, 2: 70, 3: 4}
    input_df = create_local_df(
        spark,
        [(k, n // 2) for k, count in counts.items() for n in range(count)],
        "key bigint, n int",
    )
    numbered_df = ranking.add_row_number_per_key(
        materialize(input_df.withColumn("owner", expr(key))), ["owner"], ["n"], "no"
    )
    expected = [(k, n // 2, n + 1) for k, count in counts.items() for n in range(count)]
    assert_same_rows(numbered_df.select("key", "n", "no"), expected)


def test_key_reported_as_skewed_may_have_no_rows(spark):
    empty_df = create_local_df(spark, [], "key bigint, n int")
    assert ranking.add_row_number_per_key(
        empty_df, ["key"], ["n"], "no", create_local_df(spark, [(0, 100)], SIZES_SCHEMA)
    ).isEmpty()
