import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import generate_dirty_tables, write_tables
from tillwatch.operators.skew import HOT_GROUP_ROWS_SETTING
from tillwatch.sources.warehouse import Table, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    """Force the large-table code paths on small inputs: skew handling, salted joins and multiple partitions."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(HOT_GROUP_ROWS_SETTING, 150)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def scans_of(spark, set_conf):
    """Return a function that counts the scans of a warehouse table by queries run in this test."""
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    def count_scans(table: Table) -> int:
        graphs = [
            status_store.planGraph(e.executionId())
            for e in list_executions()
            if e.executionId() not in prior_ids
        ]
        plan_nodes = [
            nodes.apply(i)
            for nodes in (graph.allNodes() for graph in graphs)
            for i in range(nodes.size())
        ]
        return sum(
            node.name().startswith("Scan") and f"{table.location.path}/0" in node.desc()
            for node in plan_nodes
        )

    prior_ids = {e.executionId() for e in list_executions()}
    return count_scans


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
