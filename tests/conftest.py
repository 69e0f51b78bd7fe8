import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_inputs
from tillbook.session import session_builder
from tillbook.sources import scratch

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("tillbook-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.default.parallelism", "2")
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.showConsoleProgress", "false")
        # The suite runs thousands of queries that are too short to benefit from the optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions", f"-XX:TieredStopAtLevel=1 {JVM_OPTIONS}"
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(scratch.SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    """Return a session that plans queries as for large tables, with no broadcast joins or partition coalescing."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
