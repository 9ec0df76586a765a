"""The real files in the households' drop folders, `<drop_dir>/household_id=<n>/`, on any store that Spark can open.

Spark's file sources leave out empty files and names that look hidden, yet an empty download must count as the newest.
So the folders are listed first, and only the files that are asked for are read. Tasks do both where the folders are
mounted. Other stores are listed through Hadoop's file system. For that, and to reach one of Spark's sources, names
pass through the driver in batches of bounded size. Contents never do.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    replace,
    split_part,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from hearthbook.toolkit import mounted
from hearthbook.toolkit.files import NO_CHECKSUM_OPTIONS, Location, iter_batches
from hearthbook.toolkit.frames import create_local_df
from hearthbook.toolkit.scratch import (
    materialize,
    materialize_batches,
    create_scratch_folder,
)
from hearthbook.toolkit.small_files import scanning_small_files

FILES_PER_BATCH = 50_000

_FOLDER_NAME_PATTERN = re.compile(r"household_id=(0|-?[1-9][0-9]*)")
_SPARK_IGNORED_FILE_PATTERN = re.compile(r"^[._]|\._COPYING_$")
_LISTING_SCHEMA = "household_id bigint, file_name string, modified_at timestamp_ntz, size_bytes bigint"
# Paths are literal rather than glob patterns, and a file may have been deleted since it was listed.
_READ_OPTIONS = {
    "__globPaths__": False,
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
}


def _file_id(household_id: Column | str, file_name: Column | str) -> Column:
    return xxhash64(household_id, file_name)


def _list_files_on_executors(spark: SparkSession, on_disk: str) -> DataFrame:
    household_id = (
        substring_index("folder", "=", -1).cast("bigint").alias("household_id")
    )
    listing_df = mounted.list_files(spark, [on_disk], _FOLDER_NAME_PATTERN.pattern)
    return materialize(
        listing_df.select(household_id, "file_name", "modified_at", "size_bytes")
    )


def _list_files_with_hadoop(spark: SparkSession, drop_dir: str) -> DataFrame:
    def list_household_files(folder: str) -> list[tuple]:
        folder_match = _FOLDER_NAME_PATTERN.fullmatch(folder)
        return (
            [
                (int(folder_match[1]), *file)
                for file in Location(spark, f"{drop_dir}/{folder}").files()
            ]
            if folder_match
            else []
        )

    batches = iter_batches(
        chain.from_iterable(
            Location(spark, drop_dir).visit_folders(list_household_files)
        ),
        FILES_PER_BATCH,
    )
    return materialize_batches(
        spark, (create_local_df(spark, batch, _LISTING_SCHEMA) for batch in batches)
    )


def list_files(spark: SparkSession, drop_dir: str) -> DataFrame:
    """List each file's household, name, UTC modification time and size. `file_id` is a hash of household and name."""
    on_disk = Location(spark, drop_dir).mounted_path()
    listing_df = (
        _list_files_on_executors(spark, on_disk)
        if on_disk
        else _list_files_with_hadoop(spark, drop_dir)
    )
    return listing_df.withColumn("file_id", _file_id("household_id", "file_name"))


def scan_files(
    listing_df: DataFrame,
    drop_dir: str,
    reader: DataFrameReader,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load the given `list_files` entries with `reader`, apply `transform` to each scan and materialize the result.

    Each scan has the data source's columns plus `file_id`. Empty or deleted files produce no rows. Files whose names
    Spark would ignore are read from a temporary copy.
    """
    spark = listing_df.sparkSession
    staging_dir = create_scratch_folder(spark)
    on_disk = Location(spark, drop_dir).mounted_path()

    def iter_readable_paths(files: list[Row]) -> Iterator[str]:
        for file in files:
            relative_path = f"household_id={file.household_id}/{file.file_name}"
            path = f"{drop_dir}/{relative_path}"
            if (
                os.path.exists(f"{on_disk}/{relative_path}".encode())
                if on_disk
                else Location(spark, path).exists()
            ):
                if _SPARK_IGNORED_FILE_PATTERN.search(file.file_name):
                    original = Location(spark, path)
                    path = f"{staging_dir}/{file.file_id}"
                    original.copy_to(Location(spark, path))
                yield path

    folder, name = (
        split_part("_metadata.file_path", lit("/"), lit(part)) for part in (-2, -1)
    )
    household_id = split_part(folder, lit("="), lit(2))
    hashed_file_id = _file_id(
        household_id.cast("bigint"), url_decode(replace(name, lit("+"), lit("%2B")))
    )
    file_id = (
        when(household_id == "", name.cast("bigint"))
        .otherwise(hashed_file_id)
        .alias("file_id")
    )
    non_empty_df = listing_df.filter(col("size_bytes") > 0).select(
        "file_id", "household_id", "file_name"
    )
    file_iterator = non_empty_df.repartition(
        non_empty_df.count() // FILES_PER_BATCH + 1
    ).toLocalIterator()
    reader = reader.options(**_READ_OPTIONS, **NO_CHECKSUM_OPTIONS)
    scans = (
        reader.load(list(iter_readable_paths(files)))
        for files in iter_batches(file_iterator, FILES_PER_BATCH)
    )
    with scanning_small_files(spark):
        return materialize_batches(
            spark, (transform(scan.select("*", file_id)) for scan in scans)
        )


def read_files(listing_df: DataFrame, drop_dir: str) -> DataFrame:
    """Add `content` to the given `list_files` entries, dropping deleted files. Invalid UTF-8 bytes are replaced."""
    content = make_valid_utf8(col("content").cast("string")).alias("content")
    if on_disk := Location(listing_df.sparkSession, drop_dir).mounted_path():
        path = concat(
            lit(f"{on_disk}/household_id="), "household_id", lit("/"), "file_name"
        )
        non_empty_df = listing_df.filter(col("size_bytes") > 0).withColumn("path", path)
        contents_df = materialize(
            mounted.read_contents(non_empty_df).select("file_id", content)
        )
    else:
        reader = listing_df.sparkSession.read.format("binaryFile")
        contents_df = scan_files(
            listing_df, drop_dir, reader, lambda scan: scan.select("file_id", content)
        )
    existing_files_df = listing_df.join(contents_df, "file_id", "left").filter(
        isnotnull("content") | (col("size_bytes") == 0)
    )
    return existing_files_df.fillna({"content": ""})


def read_drop_folders(
    spark: SparkSession,
    drop_dir: str,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the drop folders into the `inbox_files` schema without ingesting them.

    `content` is loaded only for the files that `choose` selects from the listing.
    """
    listing_df = list_files(spark, drop_dir)
    if choose is None:
        return listing_df.withColumn("content", lit(None).cast("string"))
    return listing_df.join(
        read_files(choose(listing_df), drop_dir).select("file_id", "content"),
        "file_id",
        "left",
    )
