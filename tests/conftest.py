from __future__ import annotations

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dewline.operators.sequences import MIN_SLICE_ROWS_SETTING
from dewline.session import STARTUP_SETTINGS, configure, settings
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Collected timestamps are converted to the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    # Retry failed tasks, as a cluster would.
    builder = SparkSession.builder.master("local[*,2]").appName("dewline-tests")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        **STARTUP_SETTINGS,
    }
    session = configure(builder.config(map=spark_conf).getOrCreate())
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Split skewed keys even in small inputs, to exercise the code that merges slices."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        yield
