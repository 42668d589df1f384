import os

import pytest
from pyspark.sql import SparkSession

from tests.helpers import LOW_SKEW_THRESHOLD_CONF, settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "3")
        # Use a time zone with a half-hour offset and DST to expose any reliance on UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # The remaining settings only speed up the suite's many small queries.
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def dense_cuts(spark):
    """Lower the skew threshold so that small shards are split like hot shards on a cluster."""
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
