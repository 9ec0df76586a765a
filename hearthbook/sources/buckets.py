"""Tables bucketed by household, so that per-household transformations avoid a shuffle.

Each bucket is read by a single task. To limit skew, households too large for one bucket are stored separately, in as
many files as needed, and only their rows are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from hearthbook.sources.versions import list_active_versions, new_version
from hearthbook.toolkit.files import Location
from hearthbook.toolkit.frames import union_by_name
from hearthbook.toolkit.joins import join_lookup
from hearthbook.toolkit.scratch import materialize

ROWS_PER_BUCKET = 4_000_000

_BUCKET_KEY = "household_id"
_BUCKETS_PREFIX = "buckets_"
_LARGE_HOUSEHOLDS = "large_households"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed Parquet table at `<root>/<name>`, registered in the session catalog when it is opened."""

    name: str
    schema: str
    sort_by: tuple[str, ...] = ()

    def exists(self, spark: SparkSession, root: str) -> bool:
        return bool(list_active_versions(spark, f"{root}/{self.name}"))

    def replace(self, root: str, rows: DataFrame, sizes_df: DataFrame) -> None:
        """Overwrite the table with `rows`. In `sizes_df`, `line_count` must sum to each household's row count.

        The bucket count targets `ROWS_PER_BUCKET` rows per bucket, with enough buckets to use the session's cores.
        """
        spark = rows.sparkSession
        target_schema = StructType.fromDDL(self.schema)
        typed_df = rows.select(*target_schema.names).to(target_schema)
        household_sizes_df = materialize(
            sizes_df.groupBy(_BUCKET_KEY).agg(F.sum("line_count").alias("size"))
        )
        is_large = col("size") > ROWS_PER_BUCKET
        n_large, n_rows = household_sizes_df.agg(
            count_if(is_large), F.sum(when(~is_large, col("size")))
        ).first()
        target_buckets = max(
            (n_rows or 0) // ROWS_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
        )
        n_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        with new_version(spark, f"{root}/{self.name}") as folder:
            if n_large:
                large_households_df = household_sizes_df.filter(is_large)
                join_lookup(
                    typed_df, large_households_df, [_BUCKET_KEY], "left_semi"
                ).write.partitionBy(_BUCKET_KEY).parquet(
                    f"{folder}/{_LARGE_HOUSEHOLDS}"
                )
                typed_df = join_lookup(
                    typed_df, large_households_df, [_BUCKET_KEY], "left_anti"
                )
            path = f"{folder}/{_BUCKETS_PREFIX}{n_buckets}"
            # Bucketing and shuffle partitioning use the same hash function, so each task writes a single file.
            writer = (
                typed_df.repartition(n_buckets, _BUCKET_KEY)
                .write.bucketBy(n_buckets, _BUCKET_KEY)
                .sortBy(_BUCKET_KEY, *self.sort_by)
            )
            writer.saveAsTable(
                self._catalog_name(path), format="parquet", mode="append", path=path
            )

    def per_household(
        self,
        spark: SparkSession,
        root: str,
        step: Callable[[DataFrame], DataFrame],
        household_id: int | None = None,
    ) -> DataFrame:
        """Apply `step` to the stored rows, preserving their bucketing. It must process each household independently.

        If `household_id` is given, the scan is pruned to that household's bucket or partition.
        """
        versions = list_active_versions(spark, f"{root}/{self.name}")
        if not versions:
            raise FileNotFoundError(f"There is no table {self.name} in {root}.")
        part_dfs = [
            self._open(spark, versions[-1], name)
            for name in Location(spark, versions[-1]).child_names()
        ]
        household_filter = (
            lit(True) if household_id is None else col(_BUCKET_KEY) == household_id
        )
        return union_by_name(
            *[
                step(part_df.filter(household_filter))
                for part_df in part_dfs
                if part_df is not None
            ]
        )

    def _open(self, spark: SparkSession, folder: str, part: str) -> DataFrame | None:
        path = f"{folder}/{part}"
        if part == _LARGE_HOUSEHOLDS:
            return (
                spark.read.schema(self.schema)
                .parquet(path)
                .select(*StructType.fromDDL(self.schema).names)
            )
        if not part.startswith(_BUCKETS_PREFIX):
            return None
        table_name = self._catalog_name(path)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}) USING parquet CLUSTERED BY ({_BUCKET_KEY}) "
            f"SORTED BY ({', '.join([_BUCKET_KEY, *self.sort_by])}) INTO {int(part.removeprefix(_BUCKETS_PREFIX))} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)

    def _catalog_name(self, path: str) -> str:
        return f"hearthbook_{self.name}_{sha256(path.encode()).hexdigest()[:16]}"
