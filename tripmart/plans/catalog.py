"""Definitions of the seven models: their dependencies, materialization and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmart.models.aggregates import (
    DAILY_METRICS,
    ZONE_PERFORMANCE,
    daily_metrics,
    zone_performance,
)
from tripmart.models.codes import BOROUGHS
from tripmart.models.enriched import enrich_trips
from tripmart.models.staging import stage_stored_trips, stage_zones
from tripmart.models.star import FACT, ZONE_DIMENSION, trip_fact, zone_dimension
from tripmart.plans.corrections import CORRECTED_TRIPS, UNAPPLIED_CORRECTIONS
from tripmart.plans.refreshing import ZONE_DAYS
from tripmart.quality.checks import (
    AcceptedValues,
    Check,
    NonNegative,
    Relationship,
    not_null,
    primary_key,
)
from tripmart.sources.schemas import ROUTE
from tripmart.sources.tables import TableSpec


@dataclass(frozen=True)
class Model:
    """A model definition. `transform` takes the DataFrames named in `needs`. A model without a `table` is a view.

    `state` lists the state tables that are tied to one build of the model and truncated on rebuild.
    `is_costly` marks a view to compute only once in a build that reads it several times.
    `labelled_from` names the model that supplies the table's zone labels.
    """

    name: str
    layer: str
    needs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    checks: tuple[Check, ...]
    table: TableSpec | None = None
    state: tuple[TableSpec, ...] = ()
    is_costly: bool = False
    labelled_from: str | None = None

    def derive(self, frames: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the transform to the model's inputs without writing the result."""
        return self.transform(*[frames[name] for name in self.needs])


# In topological order: every model comes after its dependencies.
MODELS = (
    Model(
        "stg_trips",
        layer="staging",
        needs=("raw_trips",),
        transform=stage_stored_trips,
        checks=not_null(
            "pickup_datetime",
            "dropoff_datetime",
            "trip_distance",
            "fare_amount",
            "total_amount",
            *ROUTE,
        ),
        is_costly=True,
    ),
    Model(
        "stg_zones",
        layer="staging",
        needs=("raw_zones",),
        transform=stage_zones,
        checks=(*primary_key("zone_id"), *not_null("zone_name", "borough")),
    ),
    Model(
        "trips_enriched",
        layer="intermediate",
        needs=("stg_trips", "stg_zones"),
        transform=enrich_trips,
        checks=(
            *primary_key("trip_id"),
            *not_null(
                "pickup_datetime", "dropoff_datetime", "trip_distance", "total_amount"
            ),
        ),
    ),
    Model(
        "dim_zones",
        layer="marts",
        needs=("stg_zones",),
        transform=zone_dimension,
        checks=(
            *primary_key("zone_id"),
            *not_null("borough", "is_airport"),
            AcceptedValues("borough", BOROUGHS),
        ),
        table=ZONE_DIMENSION,
    ),
    Model(
        "fct_trips",
        layer="marts",
        needs=("trips_enriched",),
        transform=trip_fact,
        checks=(
            *primary_key("trip_id"),
            *not_null("pickup_date", "trip_distance", "total_amount", *ROUTE),
            NonNegative("amounts", ("total_amount", "fare_amount", "tip_amount")),
        ),
        table=FACT,
        state=(CORRECTED_TRIPS, UNAPPLIED_CORRECTIONS, ZONE_DAYS),
        labelled_from="stg_zones",
    ),
    Model(
        "agg_daily_trip_metrics",
        layer="marts",
        needs=("fct_trips",),
        transform=daily_metrics,
        checks=(*primary_key("pickup_date"), *not_null("total_trips", "total_revenue")),
        table=DAILY_METRICS,
    ),
    Model(
        "agg_zone_performance",
        layer="marts",
        needs=("fct_trips",),
        transform=zone_performance,
        checks=primary_key("zone_id"),
        table=ZONE_PERFORMANCE,
    ),
)

MODELS_BY_NAME = {model.name: model for model in MODELS}

# Checks keyed by model name. A suite need not cover every model.
CheckSuite = Mapping[str, Sequence[Check]]

DEFAULT_CHECKS: CheckSuite = {model.name: model.checks for model in MODELS}

# Excluded from the defaults: some trips reference zones missing from the lookup, so these would block every build.
ZONE_RELATIONSHIPS: CheckSuite = {
    "dim_zones": [Relationship("zone_id", "stg_zones", "zone_id")],
    "fct_trips": [Relationship(column, "dim_zones", "zone_id") for column in ROUTE],
    "agg_zone_performance": [Relationship("zone_id", "dim_zones", "zone_id")],
}


def resolve_model_dependencies(*names: str) -> tuple[Model, ...]:
    """Return the named models and their transitive dependencies, in build order."""
    required_names = {MODELS_BY_NAME[name].name for name in names}
    for model in reversed(MODELS):
        if model.name in required_names:
            required_names.update(model.needs)
    return tuple(model for model in MODELS if model.name in required_names)
