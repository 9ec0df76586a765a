"""Test that skewed keys are split across partitions without changing results."""

import random
import statistics
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, spark_partition_id, when

from hearthbook.operators import pairs
from hearthbook.session import changed_settings
from hearthbook.toolkit import joins, ranking, scratch
from hearthbook.toolkit.files import Location
from hearthbook.toolkit.frames import create_local_df
from tests.support import assert_same_rows, make_input_df, collect_rows

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_are_correct_for_skewed_and_unskewed_keys(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 50)
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(2, 99)]),
            rng.choice([7, 7, rng.randrange(99)]),
            n,
        )
        for n in range(2_000)
    ]
    key_counts, expected = Counter(), []
    for key, size, n in sorted(rows, key=lambda row: (-row[1], row[2])):
        key_counts[key] += 1
        expected.append((key, size, n, key_counts[key]))
    numbered_df = ranking.add_row_number_per_key(
        create_local_df(spark, rows, "key int, size int, n int"),
        ["key"],
        [desc("size"), "n"],
        "no",
    )
    assert_same_rows(numbered_df, expected)


def test_ranks_and_medians_are_exact_for_skewed_and_unskewed_keys(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 50)
    rng = random.Random(0)
    values = {
        size: [Decimal(rng.randrange(-300, 900)) / 100 for _ in range(size)]
        for size in (1, 2, 5, 200, 1_001)
    }
    histogram = [
        (key, value, count)
        for key in values
        for value, count in Counter(values[key]).items()
    ]
    ranked_df = ranking.cumulative_counts(
        create_local_df(spark, histogram, "key int, x decimal(18,2), frequency bigint"),
        ["key"],
        "x",
    )
    assert_same_rows(
        ranked_df,
        [
            (key, x, count, sum(other < x for other in values[key]), key)
            for key, x, count in histogram
        ],
    )
    medians_df = ranked_df.groupBy("key").agg(ranking.exact_median("x"))
    assert_same_rows(
        medians_df, [(key, statistics.median(values[key])) for key in values]
    )


@pytest.mark.parametrize("salted_exports", [2, 1_000])
def test_salted_join_spreads_large_export_across_partitions_without_losing_rows(
    spark, monkeypatch, salted_exports
):
    monkeypatch.setattr(joins, "LINES_PER_SALT", 50)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_exports)
    export_sizes = {
        datetime(2026, 3, 8, hour, 30): size
        for hour, size in enumerate([1, 50, 5_000, 200, 200, 51])
    }
    rows = [
        (exported_at, line * 2**40)
        for exported_at, size in export_sizes.items()
        for line in range(size)
    ]
    lines_df = create_local_df(spark, rows, "export timestamp_ntz, line_no bigint")
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "America/New_York"}
    ):
        joined_df = joins.join_salted(
            lines_df,
            lines_df.groupBy("export").agg(F.count("*").alias("line_count")),
            ["export"],
        )
        assert_same_rows(joined_df, rows)
        assert get_largest_partition_fraction(joined_df) < 0.3


def test_lookup_join_uses_aqe_skew_handling_between_aggregations(spark, capsys):
    facts_df = spark.range(0, 200_000, numPartitions=8).select(
        when(col("id") % 3 == 0, col("id") % 99).otherwise(0).alias("key"), "id"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        joined_df = joins.join_lookup(
            facts_df, facts_df.groupBy("key").agg(avg("id").alias("mean")), ["key"]
        )
        max_deviation_df = joined_df.groupBy("key").agg(F.max(col("id") - col("mean")))
        assert len(max_deviation_df.collect()) == 33
        max_deviation_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_large_watchlist_pairs_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SYMBOLS_PER_TILE", 10)
    symbols = [f"S{n}" for n in range(90)]
    watchlists_df = make_input_df(
        spark,
        "watchlists",
        [(1, symbol) for symbol in [*symbols, "S1", None]] + [(2, "S1")],
    )
    pairs_df = pairs.watchlist_pairs(watchlists_df)
    assert_same_rows(
        pairs.symmetrize_pairs(pairs_df),
        [(1, a, b) for a in symbols for b in symbols] + [(2, "S1", "S1")],
    )
    assert get_largest_partition_fraction(pairs_df) < 0.3


def test_scratch_files_use_shared_folder_and_cleanup_removes_only_scoped_files(
    spark, tmp_path
):
    unscoped_path = Path(
        urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
    )
    with scratch.scratch_scope():
        scoped_path = Path(
            urlparse(scratch.materialize(spark.range(1)).inputFiles()[0]).path
        )
        assert scoped_path.is_relative_to(
            urlparse(scratch.get_shared_folder(spark)).path
        )
    Location(spark, str(tmp_path)).delete_now()
    assert unscoped_path.exists() and tmp_path.exists() and not scoped_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
