"""Fixtures. `TEST_DATA_DIR` names the folder that holds the sample extracts."""

import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from claimtide.lake import Lake
from claimtide.operators.skew import HOT_KEY_ROWS_CONF
from claimtide.session import start_session
from tests.awkward import write_edge_case_extract

pytest.register_assert_rewrite("tests.comparison")

FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
    "-XX:+UseParallelGC",
]
if sys.platform == "linux":
    FAST_STARTUP_JVM_OPTIONS += [
        "-XX:+UseTransparentHugePages",
        "-Djdk.lang.Process.launchMechanism=VFORK",
    ]


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "claimtide-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, dominated by compilation and fork overhead.
            "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": False,
            "spark.sql.codegen.cache.maxEntries": 2_000,
            "spark.sql.shuffle.partitions": 8,
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_extract() -> str:
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_extract() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_extract() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory) -> str:
    extract_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_extract(extract_dir)
    return str(extract_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def set_option(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_hot_keys(set_option) -> None:
    """Lower the hot-key threshold so that small tables exercise slicing and salting."""
    set_option(HOT_KEY_ROWS_CONF, 8)
