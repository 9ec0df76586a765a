"""Tests for price histories with many symbols. All prices are synthetic."""

from datetime import date, timedelta

from pyspark.sql.functions import count, spark_partition_id

from hearthbook.plans import market
from hearthbook.toolkit import frames
from tests.support import assert_same_rows, write_tables


def test_dividend_adjustment_limits_rows_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100, raising=False)
    symbols = [f"S{n}" for n in range(1_000)]
    days = [date(2026, 1, 5) + timedelta(n) for n in range(4)]
    data_dir = write_tables(
        tmp_path,
        watchlists=[(1, symbol) for symbol in symbols],
        daily_prices=[
            (symbol, str(day), 10.0, "2026-02-01") for symbol in symbols for day in days
        ],
        dividend_payments=[(symbol, str(days[2]), "1") for symbol in symbols],
    )
    adjusted_df = market.dividend_adjusted_prices(spark, data_dir)
    expected = [
        (symbol, day, 9 if day < days[2] else 10) for symbol in symbols for day in days
    ]
    assert_same_rows(
        adjusted_df.select("symbol", "price_date", "adjusted_close"), expected
    )
    partition_counts_df = (
        adjusted_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("adjusted_close"))
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) <= 200
