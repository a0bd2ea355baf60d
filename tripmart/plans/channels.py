"""Build one set of marts from all ingestion channels, deduplicating trips across them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit, month, year

from tripmart.models.star import FACT, build_ranked_fact_rows
from tripmart.operators.joins import union_all
from tripmart.plans.building import Frames, build_models
from tripmart.plans.catalog import MODELS_BY_NAME, resolve_model_dependencies
from tripmart.plans.loading import (
    load_zones,
    parse_and_quarantine_lines,
    parse_and_quarantine_messages,
    with_pickup_day,
)
from tripmart.sources.raw import RAW_TRIPS, RAW_ZONES
from tripmart.sources.schemas import BIGINT, RAW_TRIP_COLUMNS, TEXT
from tripmart.sources.tables import TableSpec, Warehouse
from tripmart.sources.upstream import Upstream

# In priority order: when records of the same trip tie on fare, the channel listed first takes precedence.
CHANNELS = ["records", "files", "feed", "messages"]

RAW_CHANNEL_TRIPS = TableSpec(
    "raw/channel_trips",
    RAW_TRIPS.columns | {"channel": TEXT},
    partition_by=("pickup_day",),
)

# Uses the same path as the standard fact table so that every report can read it.
CHANNEL_FACT = replace(
    FACT, columns=FACT.columns | {"channel": TEXT, "valid_rows": BIGINT}
)


def land_and_build(upstream: Upstream, warehouse: Warehouse) -> Frames:
    """Load all channels and the zones into the raw layer, then build the four marts from those tables only."""
    land_channels(upstream, warehouse)
    load_zones(upstream, warehouse)
    fact_overrides = {
        "needs": ("raw_trips", "stg_zones"),
        "transform": channel_fact,
        "table": CHANNEL_FACT,
    }
    aggregates = [
        model for model in MODELS_BY_NAME.values() if "fct_trips" in model.needs
    ]
    models = [
        *resolve_model_dependencies("dim_zones"),
        replace(MODELS_BY_NAME["fct_trips"], **fact_overrides),
        *aggregates,
    ]
    sources = {
        "raw_trips": warehouse.read(RAW_CHANNEL_TRIPS),
        "raw_zones": warehouse.read(RAW_ZONES),
    }
    return build_models(warehouse, sources, models)


def land_channels(upstream: Upstream, warehouse: Warehouse) -> None:
    """Overwrite the raw records of all channels, dropping duplicate deliveries and quarantining malformed input."""
    arrival_month_cols = {
        "data_file_year": year("received_at"),
        "data_file_month": month("received_at"),
    }
    channel_dfs = (
        upstream.trips(),
        parse_and_quarantine_lines(upstream.file_lines(), warehouse),
        upstream.feed().distinct(),
        parse_and_quarantine_messages(upstream.messages(), warehouse).withColumns(
            arrival_month_cols
        ),
    )
    tagged_dfs = (
        df.select(*RAW_TRIP_COLUMNS, lit(name).alias("channel"))
        for name, df in zip(CHANNELS, channel_dfs)
    )
    warehouse.table(RAW_CHANNEL_TRIPS).replace(with_pickup_day(union_all(tagged_dfs)))


def channel_fact(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one fact row per trip, with the retained record's `channel` and the `valid_rows` count across channels."""
    channels = lit(CHANNELS)
    trips = build_ranked_fact_rows(
        records.withColumn(
            "rank", array_position(channels, col("channel")).cast("int")
        ),
        zones,
    )
    return trips.select(
        *FACT.columns, element_at(channels, col("rank")).alias("channel"), "valid_rows"
    )
