"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from farelake.session import build_session
from farelake.sources.local import from_rows
from farelake.tables import VersionedTable
from tests.compare import connect
from tests.harsh_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries and a large UTC offset to expose time zone bugs."""
    session = build_session(
        "farelake-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the path to a sample dataset large enough for testing estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection loaded with the feeds in `data_dir`."""
    return connect(data_dir)


@pytest.fixture(scope="session")
def harsh_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest sample dataset, injecting nulls, duplicates, hot keys and edge cases."""
    return write_dirty_copy(
        str(data_root / "sf0.001"), tmp_path_factory.mktemp("harsh")
    )


@pytest.fixture(scope="session")
def harsh_duck(harsh_dir):
    """Return a DuckDB connection loaded with the feeds in `harsh_dir`."""
    return connect(harsh_dir)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: from_rows(spark, rows, schema)


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for `VersionedTable` handles in a temporary directory."""
    return lambda name="table", **options: VersionedTable(
        spark, str(tmp_path / name), **options
    )
