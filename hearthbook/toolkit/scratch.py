"""Materialize intermediate results on the cluster's shared storage, where they survive executor loss."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import ParamSpec
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from hearthbook.toolkit.files import Location
from hearthbook.toolkit.frames import run_concurrently

P = ParamSpec("P")

# Scratch folders created in the innermost scope, keyed by folder name.
_scoped_locations: ContextVar[dict[str, Location] | None] = ContextVar(
    "made_in_scope", default=None
)
_local_folder: str | None = None
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def set_local_folder(path: str) -> None:
    """Name the folder that local sessions use if they have no `spark.checkpoint.dir`."""
    global _local_folder
    _local_folder = path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting. It takes the folder given to `use_local_folder`, or else
    its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return (
        checkpoint_dir or _local_folder or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new temporary folder that is deleted on application exit."""
    if output_dir:
        return output_dir
    temp_dir = f"{get_shared_folder(spark)}/hearthbook-output-{uuid4().hex}"
    Location(spark, temp_dir).create_temporary_folder()
    return temp_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the innermost scope exits, or otherwise on application exit."""
    name = f"hearthbook-scratch-{uuid4().hex}"
    path = f"{get_shared_folder(spark)}/{name}"
    folder = Location(spark, path)
    folder.create_temporary_folder()
    if (locations := _scoped_locations.get()) is not None:
        locations[name] = folder
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back. The files are deleted by application exit at the latest.

    The data is stored as Parquet, so later steps benefit from column pruning and Spark uses its actual
    size to decide whether to broadcast it in a join.
    """
    return materialize_batches(frame.sparkSession, [frame])


def materialize_batches(spark: SparkSession, batches: Iterable[DataFrame]) -> DataFrame:
    """Materialize one or more same-schema DataFrames as a single table, writing each before requesting the next."""
    path = create_scratch_folder(spark)
    for batch in batches:
        batch.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(batch.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df


def is_materialized(frame: DataFrame) -> bool:
    """Return True if `frame` came directly from `materialize`, so materializing it again would gain nothing."""
    return frame in _materialized_dfs


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *[partial(materialize, frame) for frame in frames]
    )


@contextmanager
def _cleanup_scope() -> Iterator[dict[str, Location]]:
    locations: dict[str, Location] = {}
    token = _scoped_locations.set(locations)
    try:
        yield locations
    finally:
        _scoped_locations.reset(token)
        for location in locations.values():
            location.delete_now()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized within a block or decorated job as soon as it exits.

    Any DataFrame returned from the scope must therefore read from the job's outputs.
    """
    with _cleanup_scope():
        yield


def tidy_scratch(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete its scratch folders on exit, except those that its result reads from."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_locations = _scoped_locations.get()
        with _cleanup_scope() as locations:
            result = job(*args, **kwargs)
            input_folders = {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
            retained_locations = {
                name: locations.pop(name) for name in input_folders & locations.keys()
            }
        if outer_locations is not None:
            outer_locations.update(retained_locations)
        return result

    return wrapper
