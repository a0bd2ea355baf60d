"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import get_physical_plan, rows
from tests.made_up import CLEAN_ZONES, make_edge_case_tables, write_upstream
from tripmart.session import LOCAL_DISK_SETTINGS, build_session
from tripmart.sources.tables import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            # Trip times are wall-clock times, so results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small upstream dataset with ties, nulls and boundary values, and return its path."""
    return write_upstream(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def folder(request) -> str:
    """Resolve the test parameter to an upstream folder: 'awkward', or one under `TEST_DATA_DIR`."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame a test writes as Parquet, to a table or scratch storage."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a query on given upstream rows and returns the named columns (or all) as sorted rows."""

    def run_query(query, columns: str, records=(), **tables) -> list[tuple]:
        folder = write_upstream(
            tmp_path, **{"trip_records": records, "zone_lookup": CLEAN_ZONES, **tables}
        )
        return rows(query(spark, folder), *columns.split())

    return run_query
