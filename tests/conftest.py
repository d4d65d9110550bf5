import os
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from clipyard.session import build_session
from clipyard.sources.raw import create_local_dataframe
from clipyard.sources.store import TableStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# Each example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "clipyard-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_data(tmp_path):
    """Return a function that writes tables to a data directory and returns its path."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def frame(spark):
    """Return a function that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def store(spark, out_dir):
    return TableStore(spark, out_dir)
