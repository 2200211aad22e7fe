"""Shared fixtures for the Spark session and test feeds."""

import os

import pytest
from pyspark.sql import SparkSession

from eventweir.session import SHUFFLE_PARTITIONS_KEY, scoped_settings
from tests.awkward_feeds import write_edge_case_feeds
from tests.support import StreamingJobHarness

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Use a zone with daylight saving time to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The remaining settings only reduce startup overhead for the many small queries.
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_SETTINGS)
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def few_partitions(spark):
    """Use two shuffle partitions, since each partition of a stream commits its own state files."""
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        yield


@pytest.fixture
def live(spark, tmp_path):
    return lambda job, *inputs, **options: StreamingJobHarness(
        spark, tmp_path, job, *inputs, **options
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(data_dir)
    return str(data_dir)
