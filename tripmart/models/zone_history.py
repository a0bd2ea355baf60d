"""Zone history: latest revisions and the SCD Type 2 dimension with a validity period per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, row_number, struct

from tripmart.operators.dedup import keep_last
from tripmart.sources.schemas import BOOLEAN, INT, TEXT, TIMESTAMP_NTZ, ZONE_COLUMNS
from tripmart.sources.tables import TableSpec

ZONE_HISTORY = TableSpec(
    "marts/dim_zones_history",
    {
        "zone_id": TEXT,
        "version_no": INT,
        "zone_name": TEXT,
        "borough": TEXT,
        "valid_from": TIMESTAMP_NTZ,
        "valid_to": TIMESTAMP_NTZ,
        "is_current": BOOLEAN,
    },
    key=("zone_id", "version_no"),
)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest state of each revised zone, breaking timestamp ties by the highest revision ID."""
    valid_revisions = revisions.filter(col("zone_id").isNotNull())
    return keep_last(
        valid_revisions, ["zone_id"], ["revised_at", "revision_id"]
    ).select(*ZONE_COLUMNS)


def zone_history(staged_zones: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 zone versions, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    The staged row is the initial version, with a null `valid_from` for an unbounded start. A revision
    creates a new version only if it changes the name or the borough.
    """
    deduped_revisions = keep_last(revisions, ["zone_id", "revised_at"], ["revision_id"])
    states = staged_zones.unionByName(
        deduped_revisions.select(*ZONE_COLUMNS, col("revised_at").alias("valid_from")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("zone_id").orderBy(asc_nulls_first("valid_from"))
    tracked_attributes = struct("zone_name", "borough")
    return (
        states.filter(col("zone_id").isNotNull())
        .withColumn(
            "is_change",
            ~tracked_attributes.eqNullSafe(lag(tracked_attributes).over(window)),
        )
        .filter("is_change")
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )
        .withColumn("is_current", col("valid_to").isNull())
        .select(*ZONE_HISTORY.columns)
    )
