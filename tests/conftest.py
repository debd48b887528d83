"""Shared fixtures for the Spark session, test data folders and warehouses."""

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmill.session import build_session
from starmill.warehouse import Warehouse
from tests import samples

# Tests run many short queries, where the JVM's optimising JIT compiler costs more than it saves. They also write many
# small files, and Hadoop spawns a process for each one.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
JVM_OPTIONS += (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


class DataFolders(dict):
    """Resolves external datasets under `TEST_DATA_DIR`. If it is unset, only tests that need them are skipped."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return os.path.join(
            os.environ["TEST_DATA_DIR"], {"given": "sf0.01", "large": "sf0.1"}[name]
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data folders by name: external datasets at two scales, collision-heavy edge cases, and empty tables."""
    return DataFolders(
        odd=samples.write_inputs(
            tmp_path_factory.mktemp("odd"), **samples.make_edge_case_inputs()
        ),
        empty=samples.write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_tables(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
