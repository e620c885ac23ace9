import os
from pathlib import Path

import duckdb
import pytest

from propense.plans.project import Project
from propense.session import build_session

pytest.register_assert_rewrite("tests.helpers")


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("propense-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def database(data_dir):
    """Yield an in-memory DuckDB connection with a view for each Parquet table in the dataset."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        yield connection


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config for one test. Original values are restored on teardown."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(setting):
    """Disable partition coalescing and broadcast joins so small test tables exercise the large-table code paths."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.propense.broadcastBytes", -1)


@pytest.fixture
def project(spark, tmp_path) -> Project:
    return Project(spark, str(tmp_path / "project"))
