"""Load upstream data into the raw layer unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tripmart.functions.times import day_of
from tripmart.operators.joins import union_all
from tripmart.sources.messages import parse_messages
from tripmart.sources.raw import (
    RAW_FILE_TRIPS,
    RAW_TRIPS,
    RAW_ZONES,
    REJECTED_LINES,
    REJECTED_MESSAGES,
)
from tripmart.sources.schemas import DATE
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import Table, Warehouse
from tripmart.sources.trip_files import extract_file_headers, parse_lines
from tripmart.sources.upstream import Upstream

log = logging.getLogger(__name__)

DEFAULT_YEAR = 2023


def load_raw(
    upstream: Upstream,
    warehouse: Warehouse,
    year: int = DEFAULT_YEAR,
    keep_other_years: bool = False,
) -> None:
    """Load one year of trips and then the zone lookup into the raw layer."""
    load_trips(upstream, warehouse, year, keep_other_years)
    load_zones(upstream, warehouse)


def load_trips(
    upstream: Upstream,
    warehouse: Warehouse,
    year: int = DEFAULT_YEAR,
    keep_other_years: bool = False,
) -> None:
    """Load one year's trip files, overwriting the whole table, or only that year if `keep_other_years` is set."""
    log.info("Loading the trips filed in %d into %s", year, warehouse.root)
    year_filter = col("data_file_year") == year
    records = with_pickup_day(upstream.trips().filter(year_filter))
    if keep_other_years:
        warehouse.table(RAW_TRIPS).replace_where(year_filter, records)
    else:
        warehouse.table(RAW_TRIPS).replace(records)


def load_zones(upstream: Upstream, warehouse: Warehouse) -> None:
    """Overwrite the raw zones table with the upstream zone lookup."""
    log.info("Loading the zone list into %s", warehouse.root)
    warehouse.table(RAW_ZONES).replace(upstream.zones())


def load_trip_files(lines: DataFrame, warehouse: Warehouse) -> None:
    """Load the lines of CSV trip files and quarantine malformed ones.

    Previously loaded lines are skipped, so loads are idempotent and may overlap.
    """
    warehouse.table(RAW_FILE_TRIPS).insert_missing(
        with_pickup_day(parse_and_quarantine_lines(lines, warehouse))
    )


def parse_and_quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse trip file lines, quarantine malformed ones and return the remaining records."""
    return _quarantine_rejected(
        parse_lines(lines, extract_file_headers(lines)),
        "line",
        warehouse.table(REJECTED_LINES),
    )


def parse_and_quarantine_messages(
    messages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Deduplicate and parse JSON messages, quarantine malformed ones and return the remaining records."""
    parsed = parse_messages(messages.distinct()).withColumn(
        "received_date", day_of("received_at")
    )
    return _quarantine_rejected(parsed, "payload", warehouse.table(REJECTED_MESSAGES))


def _quarantine_rejected(
    parsed: DataFrame, raw_col: str, quarantine_table: Table
) -> DataFrame:
    is_rejected = col("reason").isNotNull()
    parsed = materialize(
        parsed.withColumn(raw_col, when(is_rejected, col(raw_col))), "parsed"
    )
    quarantine_table.insert_missing(parsed.filter(is_rejected))
    return parsed.filter(~is_rejected)


def count_raw_rows(warehouse: Warehouse) -> DataFrame:
    """Return the raw layer's row counts: trips per pickup day, and total zones."""
    row_count = count("*").alias("row_count")
    trip_counts = (
        warehouse.read(RAW_TRIPS)
        .groupBy(lit("trips").alias("table_name"), "pickup_day")
        .agg(row_count)
    )
    null_day = lit(None).cast(DATE).alias("pickup_day")
    return union_all(
        [
            trip_counts,
            warehouse.read(RAW_ZONES).agg(
                lit("zones").alias("table_name"), null_day, row_count
            ),
        ]
    )


def with_pickup_day(records: DataFrame) -> DataFrame:
    """Add `pickup_day`, the raw layer's partition column."""
    return records.withColumn("pickup_day", day_of("pickup_datetime"))
