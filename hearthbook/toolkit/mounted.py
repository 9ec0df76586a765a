"""Distributed listing and reading of many small files in a folder mounted on every executor.

Spark's file sources keep an entry per file on the driver. Here the paths are ordinary DataFrame rows,
so the work is distributed across the cluster. Paths must be in the form returned by `Location.mounted_path`.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.toolkit.frames import create_local_df, repartition_by_keys
from hearthbook.toolkit.workers import register_pickle_by_value

# Approximate size of each Arrow batch that a task emits.
BATCH_BYTES = 4 << 20

_SMALL_CELL_BYTES = 256

register_pickle_by_value(__name__)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values. Only the last output column, a string or binary, may be large."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            values for batch in batches for values in zip(*batch.to_pydict().values())
        )
        rows, size_bytes = [], 0
        for row in (row for values in input_rows for row in func(*values)):
            rows.append(row)
            size_bytes += len(row[-1]) + _SMALL_CELL_BYTES
            if size_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, size_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def _iter_entries(folder: str) -> Iterator[tuple[str, os.DirEntry]]:
    """Yield a folder's entries as Hadoop lists them, skipping .crc checksum files and non-UTF-8 names."""
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            name = entry.name.decode(errors="replace")
            if name.encode() == entry.name and not (
                name.startswith(".") and name.endswith(".crc")
            ):
                yield name, entry


def list_files(
    spark: SparkSession, parents: Sequence[str], folder_pattern: str
) -> DataFrame:
    """List the files in subfolders of `parents` whose names fully match the regex `folder_pattern`.

    Includes empty and hidden files. Returns `folder`, `file_name`, `size_bytes` and `modified_at` (UTC, truncated
    to milliseconds).
    """

    def iter_folders(parent: str) -> Iterator[tuple]:
        for name, entry in _iter_entries(parent):
            if re.fullmatch(folder_pattern, name) and entry.is_dir():
                yield (f"{parent}/{name}",)

    def iter_files(folder: str) -> Iterator[tuple]:
        for name, entry in _iter_entries(folder):
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield folder, entry.stat().st_mtime_ns // 1_000_000 * 1_000, entry.stat().st_size, name

    folders = _flat_map_rows(
        create_local_df(spark, zip(parents), "parent string"),
        iter_folders,
        "folder string",
    )
    listing_schema = (
        "folder string, modified_at timestamp_ntz, size_bytes bigint, file_name string"
    )
    return _flat_map_rows(
        repartition_by_keys(folders, "folder"), iter_files, listing_schema
    )


def read_contents(files: DataFrame) -> DataFrame:
    """Read the file for each (file_id, path) row, returning `file_id` and binary `content`. Skips missing files."""

    def read_file(file_id: int, path: str) -> Iterator[tuple]:
        with suppress(FileNotFoundError), open(path.encode(), "rb") as file:
            yield file_id, file.read()

    return _flat_map_rows(
        repartition_by_keys(files.select("file_id", "path"), "path"),
        read_file,
        "file_id bigint, content binary",
    )
