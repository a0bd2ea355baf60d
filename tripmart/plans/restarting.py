"""Resumable builds that log their progress in the warehouse, so a retry can skip completed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tripmart.functions.exact import to_hundredths, cents_to_money_total
from tripmart.operators.joins import union_all
from tripmart.plans.building import Frames, build_model, open_model
from tripmart.plans.catalog import MODELS
from tripmart.sources.schemas import INT, TEXT
from tripmart.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

# Each attempt logs a start row with a null model name, then one row per completed table.
BUILD_LOG = TableSpec(
    "state/build_log", {"build": INT, "attempt": INT, "model_name": TEXT}
)

STORED_MODELS = tuple(model for model in MODELS if model.table)


def build_or_resume(
    warehouse: Warehouse, sources: Frames, start_over: bool = False
) -> Frames:
    """Resume the latest build if it is incomplete. Otherwise, or if `start_over` is set, start a new build.

    A table is skipped only if the current build logged it and its write was committed. Complete tables
    from earlier builds are therefore rebuilt, and partially written tables are overwritten.
    """
    entries = _read_latest_build_log(warehouse).collect()
    logged_models = {entry.model_name for entry in entries}
    completed = {
        m.name
        for m in STORED_MODELS
        if m.name in logged_models and warehouse.table(m.table).is_complete()
    }
    build_id = max((entry.build for entry in entries), default=0)
    if start_over or not entries or len(completed) == len(STORED_MODELS):
        build_id = build_id + 1
        attempt = 1
        completed = set()
    else:
        attempt = max(entry.attempt for entry in entries) + 1
    log.info(
        "Build %d, attempt %d; finished so far: %s",
        build_id,
        attempt,
        sorted(completed),
    )

    _append_build_log(warehouse, build_id, attempt, None)
    frames = dict(sources)
    for model in MODELS:
        if model.name in completed:
            frames[model.name] = open_model(warehouse, model, frames)
            continue
        frames[model.name] = build_model(warehouse, model, frames)
        if model.table:
            _append_build_log(warehouse, build_id, attempt, model.name)
    return frames


def summarize_built_tables(warehouse: Warehouse) -> DataFrame:
    """Return the attempt number, row count and revenue for each table in the completed build."""
    attempts = (
        _read_latest_build_log(warehouse)
        .groupBy("model_name")
        .agg(F.max("attempt").alias("built_in_attempt"))
    )
    totals = (
        compute_table_totals(warehouse, m.table).withColumn("model_name", lit(m.name))
        for m in STORED_MODELS
    )
    return attempts.join(union_all(totals), "model_name")


def compute_table_totals(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return a stored table's `row_count` and `revenue`. Revenue is null if the table has no amount column."""
    amount_cols = spec.columns.keys() & {"total_amount", "total_revenue"}
    cents = (
        coalesce(F.sum(to_hundredths(amount_cols.pop())), lit(0))
        if amount_cols
        else lit(None)
    )
    return warehouse.read(spec).agg(
        count("*").alias("row_count"), cents_to_money_total(cents).alias("revenue")
    )


def _read_latest_build_log(warehouse: Warehouse) -> DataFrame:
    entries = warehouse.table(BUILD_LOG).read_or_empty()
    return entries.filter(col("build") == entries.agg(F.max("build")).scalar())


def _append_build_log(
    warehouse: Warehouse, build_id: int, attempt: int, model_name: str | None
) -> None:
    values = dict(zip(BUILD_LOG.columns, map(lit, (build_id, attempt, model_name))))
    warehouse.table(BUILD_LOG).append(
        warehouse.spark.range(1, numPartitions=1).withColumns(values)
    )
