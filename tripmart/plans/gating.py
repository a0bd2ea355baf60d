"""Build the models with quality gates, skipping those downstream of a failed check."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tripmart.plans.building import Frames, build_model
from tripmart.plans.catalog import (
    DEFAULT_CHECKS,
    MODELS,
    Model,
    CheckSuite,
    resolve_model_dependencies,
)
from tripmart.quality.checks import FAIL, PASS, Check, Relationship, run_checks
from tripmart.sources.tables import Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"

_REPORT_SCHEMA = "model_name string, status string, row_count bigint, failed_checks int, orphan_rows bigint"


def build_with_quality_gates(
    warehouse: Warehouse, sources: Frames, suite: CheckSuite = DEFAULT_CHECKS
) -> DataFrame:
    """Build and check each model in order, skipping models downstream of one with a failed check.

    A check runs as soon as all models that it reads are built; if one of them is skipped, so is the check.
    A failed model's output is kept for inspection. A skipped model's existing table is left unchanged.
    """
    frames, stats_by_model = dict(sources), {}
    for model in resolve_build_order(suite):
        if any(
            name not in stats_by_model or stats_by_model[name]["failed"]
            for name in _ancestors(model)
        ):
            log.warning("Skipping %s", model.name)
            continue
        frames[model.name] = build_model(warehouse, model, frames, share_views=True)
        stats_by_model[model.name] = Counter()
        for name, stats in stats_by_model.items():
            check_deps = {
                check: {name, *check.refers_to()} for check in suite.get(name, ())
            }
            if runnable := [
                check
                for check, deps in check_deps.items()
                if model.name in deps and deps <= frames.keys()
            ]:
                _run_and_count_checks(runnable, frames[name], frames, stats)

    def build_report_row(name: str) -> tuple:
        if (stats := stats_by_model.get(name)) is None:
            return name, SKIPPED, None, None, None
        row_count = stats["rows"] if "rows" in stats else frames[name].count()
        return (
            name,
            FAIL if stats["failed"] else PASS,
            row_count,
            stats["failed"],
            stats["orphans"],
        )

    return warehouse.spark.createDataFrame(
        [build_report_row(model.name) for model in MODELS], _REPORT_SCHEMA
    )


def resolve_build_order(suite: CheckSuite) -> Iterator[Model]:
    """Yield each model after its dependencies and, where possible, after the models that their checks reference."""
    pending = {model.name: model for model in MODELS}

    def get_blockers(model: Model) -> set[str]:
        checks = [check for name in _ancestors(model) for check in suite.get(name, ())]
        return {name for check in checks for name in check.refers_to()} & pending.keys()

    while pending:
        first = next(iter(pending.values()))
        ready = (
            model
            for model in pending.values()
            if not get_blockers(model) and not pending.keys() & set(model.needs)
        )
        # A check may reference a model downstream of its own. If so, build that model and its dependencies first.
        prerequisites = (
            model
            for model in resolve_model_dependencies(*get_blockers(first))
            if model.name in pending
        )
        yield pending.pop((next(ready, None) or next(prerequisites)).name)


def _ancestors(model: Model) -> list[str]:
    return [
        dependency.name
        for dependency in resolve_model_dependencies(model.name)
        if dependency is not model
    ]


def _run_and_count_checks(
    checks: Sequence[Check], df: DataFrame, frames: Frames, stats: Counter
) -> None:
    for result in run_checks(df, checks, frames).collect():
        stats["rows"] = result.row_count
        stats["failed"] += result.status == FAIL
        stats["orphans"] += (
            result.failures if result.check_name == Relationship.name else 0
        )
