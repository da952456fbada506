"""Shared SparkSession and dataset fixtures."""

import sys

import pytest

from starmart.session import build_session
from tests import awkward
from tests.support import sample_data_dir

# Tests run thousands of tiny query plans, so limiting the JVM to the C1 JIT compiler is faster.
FAST_STARTUP_JVM_OPTIONS = "-Xms2g -Xmn512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Hadoop spawns a subprocess to set the permissions of every local file.
    FAST_STARTUP_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starmart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose results that wrongly depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward.write_data_set(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in awkward.generate_tables().items()
    }
    return awkward.write_data_set(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def data_sets(awkward_data, empty_data) -> list[str]:
    return [sample_data_dir("sf0.001"), awkward_data, empty_data]


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Return the path of a sample dataset large enough to measure the accuracy of estimates."""
    return sample_data_dir("sf0.01")
