"""Streaming jobs that monitor the feed for data quality issues, vendor inactivity and payment reversals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    struct,
)

from tripmart.functions.columns import any_of, null_as_false
from tripmart.functions.times import (
    DAY,
    HOUR,
    day_of,
    elapsed,
    hour_number,
    period_start,
)
from tripmart.models.staging import CURRENT_RULES
from tripmart.operators.joins import look_up
from tripmart.quality.checks import PASS
from tripmart.quality.freshness import freshness_status
from tripmart.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DECIMAL,
    ROUTE,
    TEXT,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    TRIP_KEY_BY_TIME,
)
from tripmart.sources.scratch import cached
from tripmart.sources.tables import TableSpec
from tripmart.streaming.runner import StreamJob

LATE_ARRIVAL_THRESHOLD = DAY
ALERT_RATE_DENOMINATOR = 5
REVERSAL_WINDOW_DAYS = 2

_QUALITY_FLAGS = ("invalid", "late", "future", "unknown_zone")
_ARRIVAL_PARTITION_COLUMNS = ("received_date",)
_TIME_BUCKET_COLUMNS = {"hour": BIGINT, "received_date": DATE}

DELIVERY_QUALITY_FLAGS = TableSpec(
    "state/judged_deliveries",
    {
        "feed_id": BIGINT,
        "vendor_id": TEXT,
        "hour_start": TIMESTAMP_NTZ,
        **dict.fromkeys(_QUALITY_FLAGS, BOOLEAN),
        **_TIME_BUCKET_COLUMNS,
    },
    key=("feed_id",),
    partition_by=_ARRIVAL_PARTITION_COLUMNS,
    slice_by="hour",
)

HOURLY_QUALITY = TableSpec(
    "live/hourly_quality",
    {"vendor_id": TEXT, "hour_start": TIMESTAMP_NTZ, "deliveries": BIGINT}
    | {f"{flag}_rows": BIGINT for flag in _QUALITY_FLAGS}
    | {"alert": BOOLEAN, "received_date": DATE},
    key=("vendor_id", "hour_start"),
    partition_by=_ARRIVAL_PARTITION_COLUMNS,
)

VENDOR_ACTIVITY = TableSpec(
    "live/vendor_activity",
    {
        "vendor_id": TEXT,
        "first_seen": TIMESTAMP_NTZ,
        "last_seen": TIMESTAMP_NTZ,
        "received_date": DATE,
    },
    key=("vendor_id", "received_date"),
    partition_by=_ARRIVAL_PARTITION_COLUMNS,
)

# In this table `hour` is the pickup hour, which is the same for a reversal and its charges.
PAYMENTS = TableSpec(
    "state/payments",
    {
        "feed_id": BIGINT,
        "received_at": TIMESTAMP_NTZ,
        "total_amount": DECIMAL,
        **_TIME_BUCKET_COLUMNS,
    }
    | {name: TRIP_FIELDS[name] for name in TRIP_KEY_BY_TIME},
    key=("feed_id",),
    partition_by=_ARRIVAL_PARTITION_COLUMNS,
    slice_by="hour",
)

REVERSAL_PAIRS = TableSpec(
    "live/reversal_pairs",
    {
        "reversal_id": BIGINT,
        "charge_id": BIGINT,
        "charge_received_at": TIMESTAMP_NTZ,
        "received_date": DATE,
    },
    key=("reversal_id", "charge_id"),
    partition_by=_ARRIVAL_PARTITION_COLUMNS,
)


@dataclass(frozen=True)
class QualityMonitor(StreamJob):
    """Counts distinct deliveries with quality issues per vendor and arrival hour. `zones` must be unique by id."""

    name = "quality"
    zones: DataFrame

    def transform(self, deliveries: DataFrame) -> DataFrame:
        for column in ROUTE:
            deliveries = look_up(
                deliveries,
                column,
                self.zones,
                "zone_id",
                {"zone_id": f"listed_{column}"},
            )
        delay = elapsed("dropoff_datetime", "received_at")
        return deliveries.withColumns(
            {
                "hour_start": period_start("received_at", HOUR),
                "hour": hour_number("received_at"),
                "received_date": day_of("received_at"),
                "invalid": CURRENT_RULES.rejects(),
                "late": null_as_false(delay > LATE_ARRIVAL_THRESHOLD),
                "future": null_as_false(delay < 0),
                "unknown_zone": any_of(
                    isnotnull(column) & isnull(f"listed_{column}") for column in ROUTE
                ),
            }
        ).select(*DELIVERY_QUALITY_FLAGS.columns)

    def store(self, batch: DataFrame) -> None:
        flags_table = self.warehouse.table(DELIVERY_QUALITY_FLAGS)
        flags_table.insert_missing(batch.distinct())
        hourly_counts = (
            flags_table.read_slices_of(batch)
            .groupBy("received_date", "vendor_id", "hour_start")
            .agg(
                count("*").alias("deliveries"),
                *[count_if(flag).alias(f"{flag}_rows") for flag in _QUALITY_FLAGS],
            )
            .withColumn(
                "alert",
                col("invalid_rows") * ALERT_RATE_DENOMINATOR > col("deliveries"),
            )
        )
        with cached(hourly_counts):
            self.warehouse.table(HOURLY_QUALITY).upsert(hourly_counts)

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(HOURLY_QUALITY).read_or_empty().drop("received_date")
        )


class InactivityMonitor(StreamJob):
    """Reports gaps in vendor activity that exceed the freshness thresholds.

    Such a gap can't start and end on the same day, so only each vendor's first and last arrival time
    per day is needed. That is small enough to retain indefinitely in Spark's state store.
    """

    name = "silences"
    output_mode = "update"
    # Each shuffle partition gets its own state store and files, regardless of state size.
    settings = {"spark.sql.shuffle.partitions": "4"}

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(
            "vendor_id", day_of("received_at").alias("received_date")
        ).agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )

    def store(self, batch: DataFrame) -> None:
        self.warehouse.table(VENDOR_ACTIVITY).upsert(batch)

    def result(self) -> DataFrame:
        """Return the activity gaps. An `ongoing` gap is measured to the feed's latest arrival, not wall-clock time."""
        activity = self.warehouse.table(VENDOR_ACTIVITY).read_or_empty()
        next_seen = lead("first_seen").over(
            Window.partitionBy("vendor_id").orderBy("received_date")
        )
        return (
            activity.filter(isnotnull("vendor_id"))
            .select(
                "vendor_id",
                col("last_seen").alias("silent_from"),
                next_seen.alias("silent_until"),
            )
            .withColumn("ongoing", isnull("silent_until"))
            .withColumn(
                "silent_until",
                coalesce("silent_until", activity.agg(F.max("last_seen")).scalar()),
            )
            .withColumn(
                "status", freshness_status(elapsed("silent_from", "silent_until"))
            )
            .filter(col("status") != PASS)
        )


class ReversalMonitor(StreamJob):
    """Matches each reversal to charges for the same trip and opposite amount received within two days of it."""

    name = "reversals"

    def transform(self, deliveries: DataFrame) -> DataFrame:
        payments = deliveries.filter(col("total_amount") != 0)
        bucketed = payments.withColumns(
            {
                "hour": hour_number("pickup_datetime"),
                "received_date": day_of("received_at"),
            }
        )
        return bucketed.select(*PAYMENTS.columns)

    def store(self, batch: DataFrame) -> None:
        payments, batch = self.warehouse.table(PAYMENTS), batch.distinct()
        payments.insert_missing(batch)

        def read_candidates(condition: Column) -> DataFrame:
            return payments.read_slices_of(
                _explode_nearby_dates(
                    batch.filter(condition).select(*_TIME_BUCKET_COLUMNS).distinct()
                )
            )

        is_reversal = col("total_amount") < 0
        matches = match_reversals_to_charges(batch, read_candidates(is_reversal)).union(
            match_reversals_to_charges(read_candidates(~is_reversal), batch)
        )
        with cached(matches.distinct()) as pairs:
            self.warehouse.table(REVERSAL_PAIRS).insert_missing(pairs)

    def result(self) -> DataFrame:
        """Return one row per reversal-charge pair, plus one with null charge columns per unmatched reversal."""
        pairs = self.warehouse.table(REVERSAL_PAIRS).read_or_empty()
        return (
            _select_reversals(self.warehouse.table(PAYMENTS).read_or_empty())
            .join(pairs, "reversal_id", "left")
            .select(
                "reversal_id",
                "charge_id",
                "amount",
                "reversal_received_at",
                "charge_received_at",
            )
        )


def _explode_nearby_dates(df: DataFrame) -> DataFrame:
    day_offset = explode(
        sequence(lit(-REVERSAL_WINDOW_DAYS), lit(REVERSAL_WINDOW_DAYS))
    )
    return df.withColumn("shift", day_offset).withColumn(
        "received_date", date_add("received_date", "shift")
    )


def _select_reversals(payments: DataFrame) -> DataFrame:
    return _select_join_side(payments, "reversal", -col("total_amount"))


def _select_join_side(payments: DataFrame, prefix: str, amount: Column) -> DataFrame:
    return payments.filter(amount > 0).select(
        *TRIP_KEY_BY_TIME,
        amount.alias("amount"),
        "received_date",
        col("feed_id").alias(f"{prefix}_id"),
        col("received_at").alias(f"{prefix}_received_at"),
    )


def match_reversals_to_charges(
    reversal_candidates: DataFrame, charge_candidates: DataFrame
) -> DataFrame:
    """Match the reversals in `reversal_candidates` to the charges in `charge_candidates`.

    The join key includes the arrival date, which limits fan-out for heavily duplicated trips to nearby dates.
    Charges without a reversal are filtered out. The rest are salted by id and each reversal is replicated across
    the salts in use. This spreads a hot key over all tasks, even if it has too few rows to be detected as skewed.
    """
    num_partitions = int(
        charge_candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_key = struct(*TRIP_KEY_BY_TIME, "amount", "received_date").alias("match")
    reversals = _explode_nearby_dates(_select_reversals(reversal_candidates)).select(
        join_key, "reversal_id", "reversal_received_at"
    )
    charges = (
        _select_join_side(charge_candidates, "charge", col("total_amount"))
        .select(join_key, "charge_id", "charge_received_at", "received_date")
        .join(reversals.select("match").distinct(), "match", "left_semi")
        .withColumn("salt", pmod(F.hash("charge_id"), lit(num_partitions)))
    )
    salted_reversals = reversals.join(
        charges.select("match", "salt").distinct(), "match"
    )
    return (
        charges.repartition(num_partitions, "match", "salt")
        .join(
            salted_reversals.repartition(num_partitions, "match", "salt"),
            ["match", "salt"],
        )
        .filter(
            F.abs(elapsed("reversal_received_at", "charge_received_at"))
            <= REVERSAL_WINDOW_DAYS * DAY
        )
        .select(*REVERSAL_PAIRS.columns)
    )
