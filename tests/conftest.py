import os

import pytest

from hearthbook.session import build_session
from tests.rough_data import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run many short queries once each, so limiting the JIT to the C1 compiler is faster.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.hadoop.fs.viewfs.mounttable.store.link./tests": tmp_path_factory.getbasetemp().as_uri(),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample dataset of about 80 households."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Path to the sample dataset of about 800 households, large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Path to generated tables with many nulls, duplicates, ties and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture
def out(tmp_path):
    """Path to an output folder that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def remote_path(tmp_path):
    """The test's `tmp_path` as a ViewFS URI, accessible only through Hadoop's FileSystem API."""
    return f"viewfs://store/tests/{tmp_path.name}"
