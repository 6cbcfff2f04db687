"""Shared fixtures for the Spark session and the test data exports."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from tests.odd_export import generate_edge_case_tables
from tests.support import write_export
from viewledger.operators import joins
from viewledger.session import default_settings

# The tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[4]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: salted joins, no auto-broadcast, no partition coalescing."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, spark_conf):
        yield


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def small_export():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_export():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_export():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
