"""File and folder operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import islice
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, left, length, substring_index

# Reader/writer options that disable Hadoop's hidden .crc checksum files on a mounted file system.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_EPOCH = datetime(1970, 1, 1)
_MAX_CONCURRENT_FOLDERS = 16

T = TypeVar("T")


def iter_batches(items: Iterable[T], size: int) -> Iterator[list[T]]:
    """Yield the items in lists of `size`. The last batch is always shorter and may be empty."""
    iterator = iter(items)
    while len(batch := list(islice(iterator, size))) == size:
        yield batch
    yield batch


def extract_partition_value(key: str) -> Column:
    """Extract the value of the innermost `<key>=<value>` folder from each row's file path. Requires a file scan."""
    path = col("_metadata.file_path")
    parent_path = left(path, length(path) - length(substring_index(path, "/", -1)))
    return substring_index(substring_index(parent_path, f"/{key}=", -1), "/", 1)


class Location:
    """A file or folder on the cluster's storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default scheme if the path has none."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the storage is only accessible through Hadoop."""
        uri = self._store.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._store.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def visit_folders(self, func: Callable[[str], T]) -> Iterator[T]:
        """Yield `func(name)` for each subfolder, running concurrently in small batches to bound memory use."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOLDERS) as pool:
            for names in iter_batches(self.folder_names(), _MAX_CONCURRENT_FOLDERS):
                yield from pool.map(func, names)

    def folder_names(self) -> Iterator[str]:
        """Yield the name of each subfolder. This folder must exist."""
        entries = self._store.listStatusIterator(self._path)
        while entries.hasNext():
            if (status := entries.next()).isDirectory():
                yield status.getPath().getName()

    def files(self) -> list[tuple[str, datetime, int]]:
        """Return (name, UTC modification time, size) for each file in this folder, including empty and hidden files."""
        return [
            (
                status.getPath().getName(),
                _EPOCH + timedelta(milliseconds=status.getModificationTime()),
                status.getLen(),
            )
            for status in self._store.listStatus(self._path)
            if status.isFile()
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or ()
        ]

    def copy_to(self, target: "Location") -> None:
        """Copy this file to `target`, which must not already exist."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._store,
            self._path,
            target._store,
            target._path,
            False,
            False,
            self._store.getConf(),
        )

    def name_lone_files(self, name: str) -> int:
        """Rename the single file in each subfolder to `name` and return the number of files renamed."""

        def rename(folder: str) -> int:
            (status,) = self._store.listStatus(self._path.suffix(f"/{folder}"))
            if not self._store.rename(
                status.getPath(), self._path.suffix(f"/{folder}/{name}")
            ):
                raise OSError(f"Could not name the file in {self.uri()}/{folder}.")
            return 1

        return sum(self.visit_folders(rename)) if self.exists() else 0

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._store.create(self._path, False).close()

    def create_temporary_folder(self) -> None:
        """Create this folder and register it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def delete_now(self) -> None:
        """Delete this folder only if `create_temporary_folder` created it in this application."""
        if self._store.cancelDeleteOnExit(self._path):
            self._store.delete(self._path, True)
