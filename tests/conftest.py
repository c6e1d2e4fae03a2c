from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import write_shop
from tillbook.session import build_session

# Without native libraries, Hadoop spawns a process for every local file, including checksum files.
LOCAL_FS_CONFIG = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
# The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-Xms2g",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(TEST_JVM_OPTIONS),
        **LOCAL_FS_CONFIG,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample shops", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> Path:
    return write_shop(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> Path:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_shop(tmp_path_factory):
    """Return a factory that writes lists of rows as a shop dataset.

    Omitted tables are empty and omitted columns are null.
    """
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)
