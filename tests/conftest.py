import os

import pytest

from tests.awkward_data import write_edge_case_sources
from varve.session import build_session
from varve.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "set TEST_DATA_DIR to the folder of the sample tables"
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_sources(source_dir)
    return str(source_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake. Each test writes its own source data."""
    return Lake(spark, str(tmp_path / "sources"), str(tmp_path / "lake"))
