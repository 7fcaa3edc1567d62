"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the samples sf0.001, sf0.01 and sf0.1."""

import os
from uuid import uuid4

import pytest

from callstrata.session import build_session
from callstrata.sources.tables import ensure_namespace
from tests.awkward import generate_edge_case_feeds, write_feeds

# The suite runs thousands of tiny Spark jobs, so per-job overhead dominates its runtime.
TEST_SPARK_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g -Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.default.parallelism": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": "1000",
    "spark.sql.hive.gatherFastStats": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session in a time zone with a DST gap (02:00 to 03:00 on 2026-03-08), which must not affect results."""
    settings = {
        **TEST_SPARK_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable automatic broadcast joins and AQE partition coalescing so that small tables behave like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def namespace(spark, tmp_path):
    """Create an empty, uniquely named namespace."""
    return ensure_namespace(spark, f"test_{uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_sample(samples):
    """Return the path to a sample of about 5,000 realistic calls."""
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def sample(samples):
    """Return the path to a sample of about 50,000 realistic calls, enough to evaluate models and estimates."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a small data directory of edge cases: ties, boundary timestamps, hot keys and malformed text."""
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def no_calls(tmp_path_factory):
    """Create a data directory in which every feed except ``raw_towers`` is empty."""
    return write_feeds(
        tmp_path_factory.mktemp("no_calls"),
        raw_towers=generate_edge_case_feeds()["raw_towers"],
    )
