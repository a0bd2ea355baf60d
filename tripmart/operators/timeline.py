"""Time series operators that avoid range joins.

Each splits a key's timeline into time buckets and sorts only within a bucket, so a skewed key spreads
over as many tasks as it has buckets, and no event pairs are generated. Times are integers, as returned
by `tripmart.functions.times.to_micros`. Callers must merge events with the same timestamp first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from tripmart.functions.exact import floor_to
from tripmart.operators.ranking import running


def with_next_event(
    df: DataFrame, keys: Sequence[str], time_col: str, is_event: Column, within: int
) -> DataFrame:
    """Add `next_event`: the time of the key's first event at or after each row, or null if none is `within` range.

    The bucket size is `within`, so the match is either in the row's own bucket or the first event of
    the next. Each bucket's first event is therefore replicated into the previous bucket.
    """
    bucketed_df = df.withColumns(
        {
            "_block": floor_to(col(time_col), within),
            "_event": when(is_event, col(time_col)),
        }
    )
    lookahead_df = (
        bucketed_df.groupBy(*keys, (col("_block") - within).alias("_block"))
        .agg(F.min("_event").alias("_event"))
        .withColumns({time_col: col("_block") + within, "_copy": lit(True)})
    )
    next_event_time = F.min("_event").over(
        Window.partitionBy("_block", *keys).orderBy(desc(time_col))
    )
    return (
        bucketed_df.unionByName(lookahead_df, allowMissingColumns=True)
        .withColumn(
            "next_event",
            when(next_event_time - col(time_col) <= within, next_event_time),
        )
        .filter(isnull("_copy"))
        .drop("_block", "_event", "_copy")
    )


def with_nearby_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weights: Mapping[str, Column],
    reach: int,
) -> DataFrame:
    """Add a per-key rolling sum of each weight over rows within +/- `reach`, including the current row.

    Rows near a bucket boundary are replicated into the adjacent bucket. Each sum is the difference
    of two running sums, because Spark would recompute a sliding frame for every row.
    """
    bucket_size = 24 * reach
    timestamp = col(time_col)
    buckets = sequence(
        floor_to(timestamp - reach, bucket_size),
        floor_to(timestamp + reach, bucket_size),
        lit(bucket_size),
    )
    window = Window.partitionBy("_block", *keys).orderBy(time_col)

    def running_sum(weight: Column, offset: int) -> Column:
        return coalesce(
            F.sum(weight).over(window.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    sums = {
        name: running_sum(weight, reach) - running_sum(weight, -reach - 1)
        for name, weight in weights.items()
    }
    return (
        df.withColumn("_block", explode(buckets))
        .withColumns(sums)
        .filter(col("_block") == floor_to(timestamp, bucket_size))
        .drop("_block")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge each key's intervals (`first`, `last`, `events`) that are at most `gap` apart.

    The output has the same columns, so long timelines can be merged in stages: per day, then overall.
    """
    running_window = running(keys, "first", "last")
    prev_max_end = F.max("last").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_is_break", col("first") - prev_max_end > gap)
        .withColumn("_span", count_if("_is_break").over(running_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_span")
    )
