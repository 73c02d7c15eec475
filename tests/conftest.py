"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daylake.runtime import settings
from tests.odd_tables import EdgeCaseRowGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow one retry per task, since a cluster would also retry failed tasks.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Prevent workers from importing the library from the working directory, as on a cluster.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        # Use a large UTC offset with DST to verify that results are time zone independent.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["exported", "odd", "empty"])
def any_data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "exported":
        return request.getfixturevalue("data_dir")
    rows_by_table = (
        EdgeCaseRowGenerator(seed=1).tables() if request.param == "odd" else {}
    )
    return write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(settings(spark, overrides))
