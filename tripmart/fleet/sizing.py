"""Minimum fleet size needed to serve each day's trips.

A cab waits in its dropoff zone for a limited time. Every pickup that can't be matched to a waiting
cab needs a new one, so the fleet size is the number of unmatched pickups in a maximum bipartite
matching. Each zone and day can be solved independently.

Greedy matching would scan a zone's entire day in one task. Hall's theorem gives the same number
without building a matching: it is the maximum *shortage* (deficiency) of any set of time intervals,
where an interval's shortage is its pickups minus the cabs available at any point during it. Intervals
separated by less than the maximum wait can be merged without reducing the shortage. A time block as
long as the maximum wait therefore has only four cases: an interval runs through it, ends in it, begins
in it, or lies within it. Running sums within the block give the maximum shortage for each case, and
the day's few blocks are then combined by dynamic programming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
)

from tripmart.functions.exact import floor_to
from tripmart.functions.times import HOUR, to_micros
from tripmart.operators.parallelism import task_size_settings
from tripmart.operators.ranking import running
from tripmart.session import session_settings
from tripmart.sources.scratch import materialize

_ZONE_DAY_KEY = ("pickup_date", "zone")
_EVENT_COUNT_COLUMNS = ("pickups", "arrivals", "expiries")
_NEGATIVE_INFINITY = -(2**62)

# Each trip expands to three events, which take about 20x its shuffle size in a task's hash tables.
TASK_BYTES = 4 * 2**20
_SHUFFLE_EXPANSION_FACTOR = 4


def compute_min_fleet_size(
    fact_df: DataFrame, max_wait_micros: int = HOUR, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Compute the daily trip count and minimum fleet size if cabs wait up to `max_wait_micros` between trips.

    Each task reads about `task_bytes` of shuffle data, so larger inputs increase task count, not task size.
    """
    with session_settings(
        fact_df.sparkSession,
        task_size_settings(fact_df, task_bytes, _SHUFFLE_EXPANSION_FACTOR),
    ):
        return materialize(_compute_daily_fleet_size(fact_df, max_wait_micros), "fleet")


def _compute_daily_fleet_size(fact_df: DataFrame, max_wait_micros: int) -> DataFrame:
    initial_state = struct(
        lit(0).cast("bigint").alias("outside"), lit(_NEGATIVE_INFINITY).alias("inside")
    )
    sorted_blocks = sort_array(
        collect_list(struct("block", "through", "ending", "beginning", "within"))
    )
    return (
        _compute_block_shortages(
            _count_events_by_timestamp(fact_df, max_wait_micros), max_wait_micros
        )
        .groupBy(*_ZONE_DAY_KEY)
        .agg(F.sum("pickups").alias("trips"), sorted_blocks.alias("blocks"))
        .withColumn(
            "cabs", aggregate("blocks", initial_state, _accumulate_shortage)["outside"]
        )
        .groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"), F.sum("cabs").alias("cabs"))
        .withColumn("trips_per_cab", col("trips") / col("cabs"))
    )


def _count_events_by_timestamp(fact_df: DataFrame, max_wait_micros: int) -> DataFrame:
    """Count pickups, cab arrivals and expiries (a cab's last available instant) per zone, day and timestamp."""
    arrival_time = to_micros("dropoff_datetime")
    event_specs = [
        ("pickup_location_id", to_micros("pickup_datetime")),
        ("dropoff_location_id", arrival_time),
        ("dropoff_location_id", arrival_time + max_wait_micros),
    ]
    event_structs = [
        struct(
            col(zone_col).alias("zone"),
            event_time.alias("moment"),
            lit(event_type).alias("kind"),
        )
        for event_type, (zone_col, event_time) in enumerate(event_specs)
    ]
    return (
        fact_df.select("pickup_date", inline(array(*event_structs)))
        .groupBy(*_ZONE_DAY_KEY, "moment")
        .agg(
            *[
                count_if(col("kind") == event_type).alias(count_col)
                for event_type, count_col in enumerate(_EVENT_COUNT_COLUMNS)
            ]
        )
    )


def _compute_block_shortages(
    event_counts_df: DataFrame, max_wait_micros: int
) -> DataFrame:
    """Compute the maximum shortage each block can contribute in each of the four interval overlap cases."""
    running_window = running(["block", *_ZONE_DAY_KEY], "moment")
    net_demand = col("pickups") - col("arrivals")
    skip_gain = col("expiries") - col("pickups")
    # The cabs waiting at the start of a block are exactly those that expire within it.
    waiting_cabs = F.sum("expiries")
    return (
        event_counts_df.withColumn("block", floor_to(col("moment"), max_wait_micros))
        .withColumns(
            {
                "shortage": F.sum(net_demand).over(running_window),
                "late_start_gain": F.sum(skip_gain).over(running_window) - skip_gain,
            }
        )
        .withColumn("late_start_gain", F.max("late_start_gain").over(running_window))
        .groupBy("block", *_ZONE_DAY_KEY)
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum(net_demand).alias("through"),
            F.max("shortage").alias("ending"),
            (F.sum(net_demand) + F.max("late_start_gain") - waiting_cabs).alias(
                "beginning"
            ),
            (F.max(col("shortage") + col("late_start_gain")) - waiting_cabs).alias(
                "within"
            ),
        )
    )


def _accumulate_shortage(best: Column, block: Column) -> Column:
    """Fold a block into the maximum total shortages with the last interval closed (`outside`) or open (`inside`)."""
    outside, inside = best["outside"], best["inside"]
    return struct(
        greatest(outside, outside + block["within"], inside + block["ending"]).alias(
            "outside"
        ),
        greatest(inside + block["through"], outside + block["beginning"]).alias(
            "inside"
        ),
    )
