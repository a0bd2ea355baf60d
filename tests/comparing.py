"""Helpers for comparing Spark results against DuckDB results on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tripmart.definitions import load_definition

UPSTREAM_TABLES = (
    "trip_records",
    "zone_lookup",
    "zone_revisions",
    "trip_corrections",
    "trip_feed",
    "trip_messages",
    "trip_file_lines",
)


def parametrize_folders(*names: str):
    """Run a test once for each named upstream folder."""
    return pytest.mark.parametrize("folder", names, indirect=True)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls first."""
    collected = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet files visible to readers. Names are never reused, so equal sets mean nothing was written."""
    files = {
        path
        for path in Path(folder).rglob("part-*.parquet")
        if "_standby" not in path.parts
    }
    assert files
    return files


def small_partition_config(size: str) -> dict[str, str]:
    """Return AQE settings that make a small dataset partition like a large one."""
    names = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    return {f"spark.sql.adaptive.{name}": size for name in names}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in UPSTREAM_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def get_expected_result(name: str, folder: str) -> pd.DataFrame:
    """Run a query's reference SQL definition in DuckDB and return the result."""
    return run_sql(load_definition(name), folder).to_pandas()


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance."""
    actual = df.toArrow()
    assert dict(zip(actual.column_names, actual.schema.types)) == dict(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-11, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n     got {actual_row}\nexpected {expected_row}"
            )
