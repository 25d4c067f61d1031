import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_snapshot
from tillhouse.session import SETTINGS
from tillhouse.sources.scratch import Scratch
from tillhouse.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Yield a SparkSession in a time zone with DST to verify results are time zone independent."""
    test_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[8]")
        .config(map=SETTINGS | test_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_snapshot():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
