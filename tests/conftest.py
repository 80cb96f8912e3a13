"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cuadre.session import build_session
from tests.rough_tables import generate_dirty_tables
from tests.tables import write_source

REPOSITORY = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.executorEnv.PYTHONPATH": str(REPOSITORY),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Callable[[str], str]:
    """Return a function that resolves the sample data directory for a scale factor, such as sf0.01."""
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def source_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes named tables (lists of dicts) to a new source directory. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def rough_source(source_of: Callable[..., str]) -> str:
    return source_of(**generate_dirty_tables(seed=1))


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
