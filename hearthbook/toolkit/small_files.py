"""Settings that speed up Spark's built-in readers and writers on many small files.

Without its native library, which PySpark does not ship, Hadoop spawns a `chmod` process for every file and folder it
creates on a mounted file system. That takes far longer than writing a small file. `MountedFileSystem.java` avoids it.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile, ZipInfo

from pyspark.sql import SparkSession

from hearthbook.session import changed_settings
from hearthbook.toolkit.files import NO_CHECKSUM_OPTIONS, Location

_FILE_SYSTEM_CLASS = "hearthbook.MountedFileSystem"
# With the default open cost of 4 MB per file, Spark would start a task for every few downloaded files.
_OPEN_COST_BYTES = 128 << 10

_prepared_sessions: WeakSet[SparkSession] = WeakSet()
_prepare_lock = Lock()
# Scans modify the session config, so scans from concurrent jobs must run one at a time.
_scan_lock = Lock()


def _register_file_system(spark: SparkSession) -> None:
    """Compile the file system class with Spark's bundled Janino compiler and add it to the driver and executors."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    compiler = getattr(spark.sparkContext._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.setParentClassLoader(hadoop_conf.getClassLoader())
    compiler.cook(
        (files(__package__) / "MountedFileSystem.java").read_text(encoding="utf-8")
    )
    with ZipFile(jar_buffer := io.BytesIO(), "w") as jar:
        jar.writestr(
            ZipInfo(f"{_FILE_SYSTEM_CLASS.replace('.', '/')}.class"),
            compiler.getBytecodes()[_FILE_SYSTEM_CLASS],
        )
    spark._jsparkSession.addArtifact(jar_buffer.getvalue(), f"{_FILE_SYSTEM_CLASS}.jar")
    hadoop_conf.setClassLoader(compiler.getClassLoader())


def get_small_file_options(spark: SparkSession, path: str) -> dict[str, str | bool]:
    """Return options for writing many small files under `path`. Storage that is not mounted needs none."""
    if Location(spark, path).mounted_path() is None:
        return {}
    with _prepare_lock:
        if spark not in _prepared_sessions:
            _register_file_system(spark)
            _prepared_sessions.add(spark)
    return {**NO_CHECKSUM_OPTIONS, "fs.file.impl": _FILE_SYSTEM_CLASS}


@contextmanager
def scanning_small_files(spark: SparkSession) -> Iterator[None]:
    """Pack many files into each task for scans that are built and run within the block."""
    # By default, Spark lists each path in a separate task.
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
    }
    with _scan_lock, changed_settings(spark, settings):
        yield
