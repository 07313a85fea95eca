"""Shared fixtures: a local Spark session, sample tables and temporary locations."""

import os
from pathlib import Path

import pytest

from streamgauge.session import build_session
from streamgauge.sinks.job_log import job_logger
from streamgauge.sinks.telemetry import TelemetryStore
from streamgauge.storage.files import Location
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # A half-hour UTC offset and a DST transition within the data must not affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("streamgauge-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables at the middle of the three scale factors."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    """Return the edge-case rows of each table in `awkward_dir`."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def store(folder):
    return TelemetryStore(folder / "telemetry")


@pytest.fixture
def logger(store):
    """Yield a job logger. Flush its handler before reading from the store."""
    with job_logger(store, "test_job") as log:
        yield log
        log.handlers[0].buffer.clear()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins use the same strategy as at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
