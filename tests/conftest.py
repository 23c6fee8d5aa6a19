import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("gridmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridmart-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tiny_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="gridmart-test-", dir="/tmp")
