"""Intermediate results on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import session_settings
from tripmart.sources.files import make_temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Hex IDs dominate a stored trip's size. Snappy, Spark's default, can't compress them; zstd halves them.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the checkpoint directory. It is deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/tripmart-{label}-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage of DataFrames that are reused or built in a loop. It also gives Spark
    accurate size statistics, so a later join broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, label)
    rows.write.mode("append").option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    # Let AQE coalesce the output; otherwise a small result is cached with the full shuffle partition count.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
