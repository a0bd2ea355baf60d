"""Apply revisions to the zone dimension and propagate them to the fact table's zone labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tripmart.functions.columns import any_of, first_matching_label
from tripmart.models.enriched import ZONE_LABELS, with_zone_labels
from tripmart.models.star import FACT, ZONE_DIMENSION, zone_dimension
from tripmart.models.zone_history import get_latest_revisions
from tripmart.plans.corrections import CORRECTED_TRIPS
from tripmart.plans.incremental import INSERTED, UPDATED
from tripmart.plans.refreshing import mark_stale
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import Warehouse


def revise_zones(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert each zone's latest revision into the dimension and return the changed rows with their `merge_action`."""
    dimension = warehouse.table(ZONE_DIMENSION)
    labels = struct("zone_name", "borough")
    existing_df = dimension.read().select("zone_id", labels.alias("stored"))
    action = first_matching_label(
        {INSERTED: isnull("stored"), UPDATED: labels != col("stored")}
    )
    revised_df = zone_dimension(get_latest_revisions(revisions)).join(
        existing_df, "zone_id", "left"
    )
    changes = (
        revised_df.withColumn("merge_action", action)
        .filter(isnotnull("merge_action"))
        .drop("stored")
    )
    changes = materialize(changes, "zone-changes")
    dimension.upsert(changes)
    return changes


def relabel_fact(warehouse: Warehouse) -> DataFrame:
    """Update the fact table's zone labels from the zone dimension and return the changed trips.

    `pickup_changed` and `dropoff_changed` flag which labels changed. Unaffected date partitions are not rewritten.
    """
    zones = warehouse.read(ZONE_DIMENSION)
    labels = {role: struct(*names.values()) for role, names in ZONE_LABELS.items()}
    label_cols = [name for names in ZONE_LABELS.values() for name in names.values()]
    change_flags = {
        f"{role}_changed": labels[role] != col(f"{role}_before") for role in labels
    }
    existing_df = warehouse.read(FACT).withColumns(
        {f"{role}_before": labels[role] for role in labels}
    )
    changes = (
        with_zone_labels(existing_df, zones)
        .withColumns(change_flags)
        .filter(any_of(map(col, change_flags)))
    )
    changes = materialize(
        changes.select("trip_id", "pickup_date", *label_cols, *change_flags),
        "relabelled",
    )
    mark_stale(warehouse, changes)

    # Later corrections restore trips from this table, so update it too to avoid reintroducing stale labels.
    corrected_table = warehouse.table(CORRECTED_TRIPS)
    if corrected_table.is_complete():
        corrected_table.replace_partitions(
            with_zone_labels(corrected_table.read(), zones)
        )
    # Relabelling entire date partitions is cheaper than joining the changes back on trip ID.
    warehouse.table(FACT).update_partitions_of(
        changes, lambda trips: with_zone_labels(trips, zones)
    )
    return changes
