"""Test pairwise statistics when there are too many return series to broadcast."""

from hearthbook.operators import pairs
from hearthbook.plans.market import return_pair_stats
from hearthbook.session import changed_settings
from tests.support import assert_same_rows, run_sql_definition


def test_multi_block_pair_stats_match_sql_definition(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(pairs, "SERIES_PER_BLOCK", 4)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            return_pair_stats(spark, sample_dir),
            run_sql_definition(sample_dir, "return_pair_stats"),
        )
