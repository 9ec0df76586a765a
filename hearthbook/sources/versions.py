"""Versioned outputs with atomic commits.

Every write goes to a new `version=N` directory and is committed by a marker file, created last. Readers ignore
directories without a marker, so an interrupted run exposes no partial writes, and no job ever modifies or deletes
data that may be in use by a reader. Each output supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct
from pyspark.sql.types import StructType

from hearthbook.toolkit.files import Location
from hearthbook.toolkit.frames import create_local_df, union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize

# Commit markers. A complete version supersedes all earlier versions; a partial version replaces only its own keys.
COMPLETE_MARKER = "_COMPLETE"
PARTIAL_MARKER = "_PARTIAL"
MAX_LIVE_VERSIONS = 16
# Subdirectories of a partial version: keys it replaces in addition to those in its rows, or all keys it replaces.
_SCOPE = "scope"
_ALL_KEYS = "keys"

# Sharding expressions. Neither may change once a table has been written with it.
BY_HOUSEHOLD_BUCKET = "pmod(xxhash64(household_id), 64)"
BY_PRICE_MONTH = "year(price_date) * 100 + month(price_date)"
# Parquet skips data by page, so small pages let a filter on a shard's leading sort column skip most other rows.
SHARD_PAGE_ROWS = 1_000

_deferred_commits: ContextVar[list[Location] | None] = ContextVar(
    "held_back", default=None
)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = (
        re.fullmatch(r"version=(\d+)", name)
        for name in Location(spark, path).child_names()
    )
    return sorted(int(match[1]) for match in matches if match)


def list_active_versions(spark: SparkSession, path: str) -> list[str]:
    """List the directories of an output's latest complete version and any later partial versions, oldest first."""
    partial_versions = []
    for version in reversed(_list_version_numbers(spark, path)):
        folder = f"{path}/version={version}"
        if Location(spark, f"{folder}/{COMPLETE_MARKER}").exists():
            return [folder, *partial_versions]
        if Location(spark, f"{folder}/{PARTIAL_MARKER}").exists():
            partial_versions.insert(0, folder)
    return partial_versions


@contextmanager
def new_version(
    spark: SparkSession, path: str, marker: str = COMPLETE_MARKER
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an error."""
    folder = f"{path}/version={max(_list_version_numbers(spark, path), default=0) + 1}"
    yield folder
    if (pending_markers := _deferred_commits.get()) is None:
        Location(spark, f"{folder}/{marker}").create_marker()
    else:
        pending_markers.append(Location(spark, f"{folder}/{marker}"))


@contextmanager
def published_together() -> Iterator[None]:
    """Defer the commit of every version written in the block until it exits without an error.

    Reads inside the block still see the previous versions, so the block may write each output only once.
    """
    pending_markers: list[Location] = []
    token = _deferred_commits.set(pending_markers)
    try:
        yield
    finally:
        _deferred_commits.reset(token)
    for marker in pending_markers:
        marker.create_marker()


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored at `<root>/<name>`.

    A merge replaces all rows with a matching `key`. If the table has no key, a merge only appends.
    `shard_by` is a SQL expression over the key with a bounded number of integer values. The table is partitioned by
    that value, so that an incremental job can read only the affected shards.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    shard_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self, spark: SparkSession, root: str) -> bool:
        return bool(self._live(spark, root))

    def read(self, spark: SparkSession, root: str, reused: bool = False) -> DataFrame:
        """Read the current rows with the declared schema, or an empty DataFrame if the table was never written.

        Set `reused` to materialize the rows retained from earlier versions, so those versions are scanned only once.
        """
        return self._current(spark, self._live(spark, root), reused=reused)

    def read_shards_of(
        self, root: str, incoming: DataFrame, where: Column | bool = True
    ) -> DataFrame:
        """Read the current rows of the shards that the `incoming` rows map to, pruning all other shards.

        `where` is an additional predicate on the key that is pushed down to the scan. Parquet filters cannot reference
        partition columns, so the data files also store the shard in the `in_shard` column.
        """
        spark = incoming.sparkSession
        folders = self._live(spark, root)
        shards = (
            [
                shard
                for (shard,) in incoming.selectExpr(self.shard_by).distinct().collect()
            ]
            if folders
            else []
        )
        shard_filter = col("shard").isin(shards) | (
            isnull("shard") & lit(None in shards)
        )
        return self._current(spark, folders, shard_filter & where)

    def replace(self, root: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        with new_version(rows.sparkSession, f"{root}/{self.name}") as folder:
            self._write(rows, folder)

    def merge(
        self,
        root: str,
        rows: DataFrame,
        scope: DataFrame | None = None,
        rows_in_scope: bool = False,
    ) -> None:
        """Upsert `rows`, replacing all existing rows whose key appears in `rows` or `scope`.

        Keys that appear only in `scope` are deleted. Only the new rows are written, but the table is compacted first
        once it has `MAX_LIVE_VERSIONS` active versions. Set `rows_in_scope` only if `scope` contains every key in
        `rows`; it lets readers avoid scanning the rows for their keys.
        """
        spark = rows.sparkSession
        active_versions = self._live(spark, root)
        if len(active_versions) >= MAX_LIVE_VERSIONS:
            self.replace(root, self._current(spark, active_versions))
        with new_version(
            spark,
            f"{root}/{self.name}",
            PARTIAL_MARKER if active_versions else COMPLETE_MARKER,
        ) as folder:
            self._write(rows, folder)
            if active_versions and scope is not None:
                keys = self._typed(scope, self.key).distinct()
                keys.write.parquet(f"{folder}/{_ALL_KEYS if rows_in_scope else _SCOPE}")

    def _current(
        self,
        spark: SparkSession,
        folders: list[str],
        shard_filter: Column | None = None,
        reused: bool = False,
    ) -> DataFrame:
        if not folders:
            return create_local_df(spark, [], self.schema)
        versions = [self._rows(spark, folder, shard_filter) for folder in folders]
        if len(versions) == 1 or not self.key:
            return union_by_name(*versions)

        numbered_versions = [
            version.withColumn("_version", lit(n)) for n, version in enumerate(versions)
        ]
        replaced_keys = [
            self._replaced_keys(folders[n], versions[n]).withColumn("_version", lit(n))
            for n in range(1, len(versions))
        ]
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = struct(*self.key).alias("_key")
        latest_by_key = (
            union_by_name(*replaced_keys)
            .groupBy(join_key)
            .agg(F.max("_version").alias("_newest"))
        )
        is_current = col("_version") == coalesce("_newest", lit(0))
        # Rows in the latest version are never superseded, so exclude them from the join.
        earlier_rows = union_by_name(*numbered_versions[:-1]).select("*", join_key)
        retained_rows = (
            join_lookup(earlier_rows, latest_by_key, ["_key"])
            .filter(is_current)
            .select(*self.columns)
        )
        return union_by_name(
            materialize(retained_rows) if reused else retained_rows, versions[-1]
        )

    def _rows(
        self, spark: SparkSession, folder: str, shard_filter: Column | None
    ) -> DataFrame:
        # An empty version has no partition directories from which Spark could infer the shard column.
        schema = (
            f"{self.schema}, shard bigint, in_shard bigint"
            if self.shard_by
            else self.schema
        )
        rows = spark.read.schema(schema).parquet(f"{folder}/rows")
        return (rows if shard_filter is None else rows.filter(shard_filter)).select(
            *self.columns
        )

    def _replaced_keys(self, folder: str, rows: DataFrame) -> DataFrame:
        """Return the keys whose earlier rows are superseded by a partial version."""
        spark = rows.sparkSession
        reader = spark.read.schema(self.schema)
        if Location(spark, f"{folder}/{_ALL_KEYS}").exists():
            rows = reader.parquet(f"{folder}/{_ALL_KEYS}")
        elif Location(spark, f"{folder}/{_SCOPE}").exists():
            rows = union_by_name(rows, reader.parquet(f"{folder}/{_SCOPE}"))
        return rows.select(*self.key)

    def _live(self, spark: SparkSession, root: str) -> list[str]:
        return list_active_versions(spark, f"{root}/{self.name}")

    def _typed(
        self, df: DataFrame, column_names: tuple[str, ...] | list[str]
    ) -> DataFrame:
        table_schema = StructType.fromDDL(self.schema)
        return df.select(*column_names).to(
            StructType([table_schema[name] for name in column_names])
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        output = self._typed(rows, self.columns)
        partition_columns = self.partition_by
        if self.shard_by:
            shard_columns = dict.fromkeys(
                ("shard", "in_shard"), expr(self.shard_by).cast("bigint")
            )
            output = output.withColumns(shard_columns).hint("rebalance", "shard")
            partition_columns = ("shard",)
        if self.sort_by:
            output = output.sortWithinPartitions(*partition_columns, *self.sort_by)
        options = (
            {"parquet.page.row.count.limit": SHARD_PAGE_ROWS} if self.shard_by else {}
        )
        output.write.options(**options).partitionBy(*partition_columns).parquet(
            f"{folder}/rows"
        )
