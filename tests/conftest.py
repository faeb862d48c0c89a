import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from pactline.session import build_session
from pactline.sources import schemas
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to a sample dataset large enough for accuracy tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Return the path to a small CRM dataset with blanks, malformed values, ties and conflicts."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7))


@pytest.fixture
def crm_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes CRM tables (e.g. ``contracts=[...]``) and returns their path."""

    def write_crm(**rows_by_table: list[dict]) -> str:
        tables = {
            getattr(schemas, name.upper()): rows for name, rows in rows_by_table.items()
        }
        return write_tables(tmp_path_factory.mktemp("crm"), tables)

    return write_crm
