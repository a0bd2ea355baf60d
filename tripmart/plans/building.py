"""Build the models and run their data quality checks."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json

from tripmart.models.enriched import get_broadcast_zone_labeller
from tripmart.operators.joins import union_all
from tripmart.plans.catalog import DEFAULT_CHECKS, MODELS, Model, CheckSuite
from tripmart.plans.loading import DEFAULT_YEAR, load_raw
from tripmart.quality.checks import FAIL, run_checks
from tripmart.sources.raw import RAW_TRIPS, RAW_ZONES
from tripmart.sources.schemas import BIGINT, TEXT
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import TableSpec, Warehouse
from tripmart.sources.upstream import Upstream

log = logging.getLogger(__name__)

# DataFrames of sources and built models, keyed by name.
Frames = dict[str, DataFrame]

_CHECK_KEY_COLUMNS = {"model_name": TEXT, "check_name": TEXT, "column_name": TEXT}
CHECK_REPORT = TableSpec(
    "quality/check_report", _CHECK_KEY_COLUMNS | {"failures": BIGINT, "status": TEXT}
)
FAILURES = TableSpec("quality/check_failures", _CHECK_KEY_COLUMNS | {"failure": TEXT})


def read_upstream_sources(upstream: Upstream) -> Frames:
    """Read the build sources directly from upstream, for all years."""
    return {"raw_trips": upstream.trips(), "raw_zones": upstream.zones()}


def read_landed_sources(warehouse: Warehouse) -> Frames:
    """Read the build sources from the warehouse's raw layer."""
    return {
        "raw_trips": warehouse.read(RAW_TRIPS),
        "raw_zones": warehouse.read(RAW_ZONES),
    }


def build_model(
    warehouse: Warehouse, model: Model, frames: Frames, share_views: bool = False
) -> DataFrame:
    """Overwrite the model's table, if it has one, and truncate its state tables. Then open the model."""
    if model.table:
        log.info("Writing %s", model.name)
        relabel = (
            get_broadcast_zone_labeller(frames[model.labelled_from])
            if model.labelled_from in frames
            else None
        )
        dataclasses.replace(warehouse.table(model.table), relabel=relabel).replace(
            model.derive(frames)
        )
        for state_table in map(warehouse.table, model.state):
            if state_table.exists():
                state_table.truncate()
    return open_model(warehouse, model, frames, share_views)


def open_model(
    warehouse: Warehouse, model: Model, frames: Frames, share_views: bool = False
) -> DataFrame:
    """Return the model's current rows and register them as a temp view under the model's name.

    With `share_views`, an expensive view is materialized to a scratch table shared by all of its consumers.
    """
    df = warehouse.read(model.table) if model.table else model.derive(frames)
    if share_views and model.is_costly:
        df = materialize(df, model.name)
    df.createOrReplaceTempView(model.name)
    return df


def build_models(
    warehouse: Warehouse,
    sources: Frames,
    models: Sequence[Model] = MODELS,
    share_views: bool = False,
) -> Frames:
    """Build the models in order without running checks. Table dependencies are read back from storage."""
    frames = dict(sources)
    for model in models:
        frames[model.name] = build_model(warehouse, model, frames, share_views)
    return frames


def open_models(
    warehouse: Warehouse, sources: Frames, models: Sequence[Model] = MODELS
) -> Frames:
    """Open the models of a previously built warehouse."""
    frames = dict(sources)
    for model in models:
        frames[model.name] = open_model(warehouse, model, frames)
    return frames


def describe_models(frames: Frames) -> DataFrame:
    """Return each model's layer, materialization, row count and the number of trips it represents."""
    return union_all(_describe_model(model, frames[model.name]) for model in MODELS)


def _describe_model(model: Model, df: DataFrame) -> DataFrame:
    if "total_trips" in df.columns:
        trip_count = coalesce(F.sum("total_trips"), lit(0))
    else:
        trip_count = count("*") if "pickup_datetime" in df.columns else lit(None)
    return df.agg(
        lit(model.name).alias("model_name"),
        lit(model.layer).alias("layer"),
        lit("table" if model.table else "view").alias("stored_as"),
        count("*").alias("row_count"),
        trip_count.cast(BIGINT).alias("trip_count"),
    )


def check_models(
    warehouse: Warehouse, frames: Frames, suite: CheckSuite = DEFAULT_CHECKS
) -> DataFrame:
    """Run every check in the suite without stopping on failures, then write and return the report."""
    reports = (
        run_checks(frames[name], checks, frames).withColumn("model_name", lit(name))
        for name, checks in suite.items()
    )
    return warehouse.publish(CHECK_REPORT, union_all(reports))


def get_check_failures(
    frames: Frames,
    model_name: str,
    check_name: str,
    column_name: str,
    suite: CheckSuite = DEFAULT_CHECKS,
) -> DataFrame:
    """Return the rows or values that fail the given check."""
    checks = {(check.name, check.column_name): check for check in suite[model_name]}
    return checks[check_name, column_name].failing(frames[model_name], frames)


def store_failures(
    warehouse: Warehouse, frames: Frames, report: DataFrame
) -> DataFrame:
    """Write and return the details of each failed check in the report, as one JSON object per failure."""
    failure_dfs = [
        get_check_failures(frames, *check)
        .select(*map(lit, check), to_json(struct("*")))
        .toDF(*FAILURES.columns)
        for check in get_failing_checks(report)
    ]
    if failure_dfs:
        warehouse.table(FAILURES).replace(union_all(failure_dfs))
    else:
        warehouse.table(FAILURES).truncate()
    return warehouse.read(FAILURES)


def get_failing_checks(report: DataFrame) -> list[Row]:
    """Collect the model, check and column name of each failed check. A report has one row per declared check."""
    return report.filter(col("status") == FAIL).select(*_CHECK_KEY_COLUMNS).collect()


def load_and_build(
    upstream: Upstream, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load one year into the raw layer, build every model from it and return the check report."""
    load_raw(upstream, warehouse, year)
    report = check_models(
        warehouse,
        build_models(warehouse, read_landed_sources(warehouse), share_views=True),
    )
    for check in get_failing_checks(report):
        log.warning("%s fails the check %s on %s", *check)
    return report
