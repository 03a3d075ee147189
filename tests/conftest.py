"""Fixtures for the shared Spark session and the input datasets used to test the jobs."""

import os
from pathlib import Path

import pytest

from tableferry import build_session
from tableferry.operators.timeline import SEGMENT_ROWS_SETTING
from tableferry.session import session_settings
from tests import awkward_tables
from tests.support import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="The inputs for the jobs, separated by commas: folders under TEST_DATA_DIR, awkward[-SEED] or empty.",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table_set(request, spark, tmp_path_factory):
    dataset_name, _, seed = request.param.partition("-")
    if dataset_name not in ("awkward", "empty"):
        return InputTables(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    data_dir = tmp_path_factory.mktemp(dataset_name)
    awkward_tables.write(data_dir, empty=dataset_name == "empty", seed=int(seed or 0))
    return InputTables(data_dir, is_made_up=True)


@pytest.fixture
def tables(spark, table_set):
    """Yield the input tables. For synthetic data, use a non-UTC time zone and tiny segments so all keys look skewed."""
    edge_case_settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        SEGMENT_ROWS_SETTING: "4",
    }
    with session_settings(spark, edge_case_settings if table_set.is_made_up else {}):
        yield table_set
