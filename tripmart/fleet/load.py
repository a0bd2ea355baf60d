"""Fleet load metrics: net flow per zone and peak trip concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from tripmart.functions.exact import floor_to
from tripmart.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    from_micros,
    to_micros,
    period_start,
)
from tripmart.models.star import trip_ends
from tripmart.operators.ranking import running

_SWEEP_BUCKET_MICROS = 10 * MINUTE


def compute_hourly_net_flow(fact_df: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total that resets at midnight."""
    is_departure = col("zone_role") == "pickup"
    return (
        trip_ends(fact_df)
        .groupBy("location_id", period_start("end_time", HOUR).alias("hour_start"))
        .agg(
            count_if(is_departure).alias("departures"),
            count_if(~is_departure).alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn(
            "day_balance",
            F.sum("net_flow").over(
                running([day_of("hour_start"), "location_id"], "hour_start")
            ),
        )
    )


def compute_daily_peak_concurrency(fact_df: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, the time that peak is first reached, and the hours driven.

    Trips are split at midnight and converted to +1 and -1 events. A sweep line runs independently over
    each ten-minute bucket, so the daily aggregation only has to combine up to 144 bucket summaries.
    """
    day = col("day")
    event_time = col("moment")
    delta = col("change")
    start = to_micros("pickup_datetime")
    end = to_micros("dropoff_datetime")
    events = array(
        struct(greatest(start, day).alias("moment"), lit(1).alias("change")),
        struct(least(end, day + DAY).alias("moment"), lit(-1).alias("change")),
    )
    buckets_df = (
        fact_df.withColumn(
            "day",
            explode(sequence(floor_to(start, DAY), floor_to(end - 1, DAY), lit(DAY))),
        )
        .select(day, inline(events))
        .groupBy(day, event_time)
        .agg(F.sum(delta).alias("change"))
        .withColumn("block", floor_to(event_time, _SWEEP_BUCKET_MICROS))
        .withColumn("level", F.sum(delta).over(running(["block", day], event_time)))
        .groupBy("block", day)
        .agg(
            F.sum(delta).alias("change"),
            F.max("level").alias("level"),
            max_by(event_time, struct("level", -event_time)).alias("moment"),
            F.sum(
                delta.cast("decimal(16,0)") * (day - event_time).cast("decimal(11,0)")
            ).alias("driven"),
        )
    )
    concurrency_at_bucket_start = F.sum(delta).over(running([day], "block")) - delta
    return (
        buckets_df.withColumn("level", concurrency_at_bucket_start + col("level"))
        .groupBy(day)
        .agg(
            day_of(from_micros(day)).alias("service_date"),
            F.max("level").alias("peak_trips"),
            from_micros(max_by(event_time, struct("level", -event_time))).alias(
                "peak_at"
            ),
            (F.sum("driven").cast("double") / HOUR).alias("busy_hours"),
        )
        .drop("day")
    )
