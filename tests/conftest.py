"""Shared fixtures for the Spark session, data directories and warehouse."""

import os

import pytest

from metropanel.session import build_session
from metropanel.warehouse import Warehouse
from metropanel.warehouse.schema import ROSTER
from metropanel.warehouse.table import Table
from tests import awkward
from tests.builders import METROS, Stopped, make_df


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, whose UI history would otherwise fill the driver heap.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def rostered(warehouse):
    """Return a warehouse seeded with only a three-metro roster table."""
    warehouse.table(ROSTER.name).replace(make_df(ROSTER.ddl, METROS))
    return warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values, and restore the originals on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_data_plans(configure):
    """Disable automatic broadcast joins and AQE (including partition coalescing) to get large-table query plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def stop_after_each_write(monkeypatch):
    """Return a function that enables a simulated crash right after each table's first non-empty commit."""
    original_commit = Table._commit
    crashed_locations = []

    def commit_and_crash(table, version):
        original_commit(table, version)
        if version.parts and table.location not in crashed_locations:
            crashed_locations.append(table.location)
            raise Stopped(table.location)

    def enable_crashes():
        monkeypatch.setattr(Table, "_commit", commit_and_crash)
        return crashed_locations

    return enable_crashes
