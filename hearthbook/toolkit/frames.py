"""Small DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK = 250_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark their exact size and triggers no job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest `order` per key, plus any named aggregates over the key's rows.

    Partial aggregation means each task shuffles only one candidate per key, however many rows the key has.
    """
    row_struct = struct(*[name for name in df.columns if name not in keys])
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    first_df = df.groupBy(*keys).agg(
        min_by(row_struct, order).alias("_first"), *agg_exprs
    )
    return first_df.select(*keys, "_first.*", *aggregates)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by the keys across all shuffle partitions, ahead of an expensive step with a small input.

    Adaptive query execution (AQE) sizes partitions by bytes and would otherwise coalesce them into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that uses the whole cluster and limits each task to about `ROWS_PER_TASK` rows.

    Intended for narrow rows, whose memory use in sorts and hash tables far exceeds their shuffle size.
    The inputs are counted, so they should be materialized.
    """
    row_count = sum(df.count() for df in dfs)
    return max(
        dfs[0].sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_TASK + 1,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
