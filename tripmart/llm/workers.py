"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tripmart
from tripmart.sources.files import write_new_file
from tripmart.sources.scratch import create_scratch_dir

# Return type of a task function: maps each column name to an Arrow array, NumPy array or list.
Arrays = Mapping[str, Any]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

_prepared_applications: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and set a small Arrow batch size unless one is already configured.

    Batches are kept small because the operators need tens of bytes of working memory per input byte.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(tripmart.__file__).parent
    if sc.applicationId in _prepared_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{create_scratch_dir(spark, 'code')}/tripmart-workers.zip"
    write_new_file(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _prepared_applications.add(sc.applicationId)


def add_columns(
    df: DataFrame, func: Callable[..., Arrays], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns that `func` computes from batches of `input_cols`, replacing any with the same names."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    @arrow_udf(spark_schema)
    def compute_columns(batch: pa.Array) -> pa.Array:
        return pa.record_batch(
            dict(func(*batch.flatten())), arrow_schema
        ).to_struct_array()

    return df.drop(*spark_schema.names).select(
        "*", inline(array(compute_columns(struct(*input_cols))))
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Arrays], schema: str
) -> DataFrame:
    """Group by `key` and apply `func` to each group. The caller is responsible for bounding group sizes."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)
    return df.groupBy(key).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), spark_schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Arrays],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames. A side with no rows for a key is passed as an empty table."""
    spark_schema, arrow_schema = _prepare_arrow_udf(left_df, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: _to_arrow_table(func(left, right), arrow_schema),
        spark_schema,
    )


def _to_arrow_table(result: Arrays, arrow_schema: pa.Schema) -> pa.Table:
    # Arrow's memory pool would otherwise retain a group's working memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return pa.table(dict(result), schema=arrow_schema)


def _prepare_arrow_udf(
    df: DataFrame, schema: StructType | str
) -> tuple[StructType, pa.Schema]:
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)
