"""Exact quantiles from value counts.

Rows are first counted per distinct value, with partial aggregation before the shuffle. The sort for
each group is then bounded by the range of the values (minutes, cents) rather than by its row count.

    value_counts(trips, ["zone"], "minutes").groupBy("zone").agg(percentile("minutes", 90))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripmart.operators.ranking import running


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, *measures: Column
) -> DataFrame:
    """Return one row per group and value with its `frequency` and any `measures`. `value` must not be null."""
    return with_positions(
        df.groupBy(*keys, value).agg(count("*").alias("frequency"), *measures),
        keys,
        value,
    )


def with_positions(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add the cumulative and total `frequency` per group, as required by `percentile` and `median`."""
    running_window = running(keys, value)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_last_position": F.sum("frequency").over(running_window),
            "_positions": F.sum("frequency").over(group_window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate to the nearest-rank percentile: the value at rank ceil(`percent` * n / 100), never interpolated."""
    return F.min(
        when(col("_last_position") * 100 >= col("_positions") * percent, col(value))
    )


def median(value: str) -> Column:
    """Aggregate to the median, averaging the two middle values when the count is even."""
    upper_middle = F.min(
        when(col("_last_position") * 2 > col("_positions"), col(value))
    )
    return (percentile(value, 50) + upper_middle) / 2
