"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.models.staging import stage_zones
from tripmart.models.star import ZONE_DIMENSION
from tripmart.models.zone_history import ZONE_HISTORY, zone_history
from tripmart.plans import (
    building,
    channels,
    compaction,
    gating,
    incremental,
    loading,
    refreshing,
    zone_changes,
)
from tripmart.plans.catalog import (
    DEFAULT_CHECKS,
    ZONE_RELATIONSHIPS,
    resolve_model_dependencies,
)
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.restarting import build_or_resume, summarize_built_tables
from tripmart.plans.updating import update_marts
from tripmart.quality import freshness as source_freshness
from tripmart.quality.checks import FAIL
from tripmart.queries import QUERIES
from tripmart.session import build_session
from tripmart.sources import schemas
from tripmart.sources.raw import RAW_FILE_TRIPS, RAW_TRIPS, RAW_ZONES
from tripmart.sources.scratch import cached
from tripmart.sources.tables import Warehouse
from tripmart.sources.trip_files import read_numbered_lines
from tripmart.sources.upstream import Upstream, read_declared_columns
from tripmart.sources.versions import Version
from tripmart.streaming import runner
from tripmart.streaming.jobs import APPENDED_TABLES, STREAM_JOBS, create_job

_MAX_DISPLAY_ROWS = 50
_CHECK_SUITES = {"default": DEFAULT_CHECKS, "relationships": ZONE_RELATIONSHIPS}


def load(
    spark: SparkSession,
    warehouse: str,
    upstream: str,
    year: int,
    keep_other_years: bool,
) -> None:
    """Load one year of trips and the zone lookup into the raw layer."""
    loading.load_raw(
        Upstream(spark, upstream), Warehouse(spark, warehouse), year, keep_other_years
    )


def load_files(spark: SparkSession, warehouse: str, source: str) -> None:
    """Load a directory of CSV trip files, quarantining malformed lines."""
    loading.load_trip_files(
        read_numbered_lines(spark, source), Warehouse(spark, warehouse)
    )


def run(spark: SparkSession, warehouse: str, start_over: bool) -> DataFrame:
    """Build all models from the raw layer, or resume an interrupted build."""
    target = Warehouse(spark, warehouse)
    build_or_resume(target, building.read_landed_sources(target), start_over)
    return summarize_built_tables(target)


def run_channels(spark: SparkSession, warehouse: str, upstream: str) -> None:
    """Ingest records, files, the feed and messages, then build the marts from deduplicated trips."""
    channels.land_and_build(Upstream(spark, upstream), Warehouse(spark, warehouse))


def check(spark: SparkSession, warehouse: str, suite: str) -> DataFrame:
    """Run a suite of data quality checks on the built models."""
    target = Warehouse(spark, warehouse)
    return building.check_models(
        target,
        building.open_models(target, building.read_landed_sources(target)),
        _CHECK_SUITES[suite],
    )


def failures(
    spark: SparkSession, warehouse: str, of: Sequence[str], suite: str
) -> DataFrame:
    """List the rows or values that fail one check."""
    target = Warehouse(spark, warehouse)
    checks = _CHECK_SUITES[suite]
    required_models = resolve_model_dependencies(
        of[0],
        *[name for model_check in checks[of[0]] for name in model_check.refers_to()],
    )
    return building.get_check_failures(
        building.open_models(
            target, building.read_landed_sources(target), required_models
        ),
        *of,
        checks,
    )


def build(spark: SparkSession, warehouse: str, suite: str) -> DataFrame:
    """Build and validate the models, skipping every model downstream of a failing check."""
    target = Warehouse(spark, warehouse)
    return gating.build_with_quality_gates(
        target, building.read_landed_sources(target), _CHECK_SUITES[suite]
    )


def freshness(spark: SparkSession, warehouse: str, at: datetime | None) -> DataFrame:
    """Report source freshness as the age of the latest pickup in the raw layer."""
    return source_freshness.check_freshness(
        Warehouse(spark, warehouse).read(RAW_TRIPS), [at or datetime.now()]
    )


def backfill(
    spark: SparkSession, warehouse: str, start: date, end: date, merged: Sequence[str]
) -> None:
    """Rebuild a date range of the fact table from the raw layer and previously merged batches."""
    target = Warehouse(spark, warehouse)
    batches = [_read_trip_records(spark, path) for path in merged]
    incremental.backfill(
        target, target.read(RAW_TRIPS), target.read(ZONE_DIMENSION), start, end, batches
    )


def merge(spark: SparkSession, warehouse: str, source: str) -> DataFrame:
    """Merge a Parquet table of new, late-arriving and resent trip records into the fact table."""
    target = Warehouse(spark, warehouse)
    batch_df = _read_trip_records(spark, source)
    return (
        incremental.merge_trips(target, batch_df, target.read(ZONE_DIMENSION))
        .groupBy("merge_action")
        .count()
    )


def _read_trip_records(spark: SparkSession, path: str) -> DataFrame:
    """Read trip records from a plain Parquet table or the current version of a warehouse table."""
    return read_declared_columns(
        spark, Version.current(spark, path).path, schemas.RAW_TRIP_COLUMNS
    )


def correct(spark: SparkSession, warehouse: str, source: str) -> None:
    """Apply a Parquet table of amendments and voids to the fact table."""
    apply_corrections(
        Warehouse(spark, warehouse),
        read_declared_columns(spark, source, schemas.CORRECTION_COLUMNS),
    )


def revise_zones(spark: SparkSession, warehouse: str, source: str) -> DataFrame:
    """Apply a Parquet table of all zone revisions to the zone history, zone dimension and fact table labels."""
    target = Warehouse(spark, warehouse)
    revisions_df = read_declared_columns(spark, source, schemas.REVISION_COLUMNS)
    target.table(ZONE_HISTORY).replace(
        zone_history(stage_zones(target.read(RAW_ZONES)), revisions_df)
    )
    changes_df = zone_changes.revise_zones(target, revisions_df)
    zone_changes.relabel_fact(target)
    return changes_df


def refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh both aggregate tables after changes to the fact table, and list the recomputed dates."""
    target = Warehouse(spark, warehouse)
    refreshing.refresh_zone_performance(target)
    return refreshing.refresh_daily_metrics(target)


def update(
    spark: SparkSession, warehouse: str, upstream: str, start: date, end: date
) -> None:
    """Ingest corrections, the feed and zone revisions, backfill a date range, and refresh the aggregates."""
    update_marts(Upstream(spark, upstream), Warehouse(spark, warehouse), start, end)


def stream(
    spark: SparkSession, job: str, warehouse: str, source: str, every: str | None
) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in a directory, and show its result."""
    stream_job = create_job(job, Warehouse(spark, warehouse))
    runner.start(stream_job, source, every).awaitTermination()
    return stream_job.result()


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact small files in the tables that loads and streams append to. Stop the streams first."""
    for table in map(
        Warehouse(spark, warehouse).table, (RAW_FILE_TRIPS, *APPENDED_TABLES)
    ):
        if table.is_complete():
            compaction.compact(table)


def query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a named query on a directory of upstream tables. Fact table queries also accept a warehouse."""
    return QUERIES[name](spark, source)


_BUILD_COMMANDS = (
    load,
    load_files,
    run,
    run_channels,
    check,
    failures,
    build,
    freshness,
)
_MAINTENANCE_COMMANDS = (
    backfill,
    merge,
    correct,
    revise_zones,
    refresh,
    update,
    stream,
    compact,
)

# Maps each command parameter to its argparse name or flag and its options.
_ARGUMENTS = {
    "name": (
        "name",
        {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    ),
    "job": ("job", {"choices": STREAM_JOBS}),
    "warehouse": (
        "--warehouse",
        {"required": True, "help": "the folder of the warehouse"},
    ),
    "upstream": (
        "--upstream",
        {"required": True, "help": "the folder of the upstream tables"},
    ),
    "source": ("--source", {"required": True, "help": "the path to read"}),
    "year": (
        "--year",
        {"type": int, "default": loading.DEFAULT_YEAR, "help": "default: %(default)s"},
    ),
    "keep_other_years": (
        "--keep-other-years",
        {"action": "store_true", "help": "replace only this year's records"},
    ),
    "start_over": (
        "--start-over",
        {"action": "store_true", "help": "ignore what a stopped build has finished"},
    ),
    "of": (
        "--of",
        {"required": True, "nargs": 3, "metavar": ("MODEL", "CHECK", "COLUMN")},
    ),
    "suite": (
        "--suite",
        {
            "choices": _CHECK_SUITES,
            "default": "default",
            "help": "which declared checks to use",
        },
    ),
    "merged": (
        "--merged",
        {
            "nargs": "+",
            "default": (),
            "metavar": "SOURCE",
            "help": "the merged batches, in order",
        },
    ),
    "at": (
        "--at",
        {"type": datetime.fromisoformat, "help": "the time of checking; default: now"},
    ),
    "start": (
        "--start",
        {"required": True, "type": date.fromisoformat, "help": "the first day"},
    ),
    "end": (
        "--end",
        {
            "required": True,
            "type": date.fromisoformat,
            "help": "the day after the last",
        },
    ),
    "every": (
        "--every",
        {
            "help": "keep running at this interval, such as '1 minute'; default: stop when caught up"
        },
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="A taxi-trip warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*_BUILD_COMMANDS, *_MAINTENANCE_COMMANDS, query):
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            flag, options = _ARGUMENTS[parameter]
            subparser.add_argument(flag, **options)
        subparser.add_argument(
            "--output",
            help="write the whole result, if there is one, to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check failed or the trip data is stale."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    result_df = command(SparkSession.getActiveSession() or build_session(), **options)
    if result_df is None:
        return 0
    if command not in (check, build, freshness):
        _write_or_show(result_df, output_path)
        return 0
    with cached(result_df):
        _write_or_show(result_df, output_path)
        return (
            0
            if result_df.filter(
                col("status").isin(FAIL, source_freshness.ERROR)
            ).isEmpty()
            else 1
        )


def _write_or_show(result_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
