import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from basketmill.plans.sizing import BROADCAST_LIMIT_KEY

pytest.register_assert_rewrite("tests.sql_check", "tests.helpers")

# Reduce per-job overhead, as the tests run thousands of tiny jobs. Query plans are unaffected.
FAST_SPARK_CONF = {
    "spark.default.parallelism": "3",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config(map=FAST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def tables() -> Callable[[str], str]:
    """Resolve the data directory for a scale factor, e.g. ``tables("sf0.001")``."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture
def broadcast_limit(spark: SparkSession) -> Iterator[Callable[[int], None]]:
    """Let a test temporarily lower the broadcast threshold to exercise large-data code paths."""
    yield lambda size: spark.conf.set(BROADCAST_LIMIT_KEY, str(size))
    spark.conf.unset(BROADCAST_LIMIT_KEY)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_path(
    request: pytest.FixtureRequest, broadcast_limit: Callable[[int], None]
) -> None:
    """Run a test twice: with the default broadcast threshold and with broadcasting disabled."""
    if request.param == "shuffle":
        broadcast_limit(0)
