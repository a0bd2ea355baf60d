"""Skew-tolerant deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, struct, when


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted ascending by `order_by`. Nulls sort first and null keys compare equal.

    The remaining columns break ties in schema order, so the result is deterministic. Partial
    aggregation means each task shuffles only one row per key, even if it read millions.
    """
    return _deduplicate(df, keys, order_by, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Like `keep_first`, but keep the last row in sort order."""
    return _deduplicate(df, keys, order_by, F.max)


def total_order(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return `order_by` followed by the remaining non-key columns as tiebreakers."""
    return [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*total_order(columns, keys, order_by))).alias("_winner")
    )
    return deduped_df.select(*keys, "_winner.*").selectExpr(*columns)


def drop_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the duplicates that `keep_first` discards, including n - 1 of n identical first rows.

    Rows are ranked per key within each input partition, then only each partition's first row is ranked
    globally. This keeps a single task from having to rank all rows of a skewed key.
    """
    global_partition_id = -1
    sort_cols = total_order(df.columns, keys, order_by)
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_cols)) == 1
    )
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(
            "_heat", when(is_first, global_partition_id).otherwise(col("_heat"))
        )
        .withColumn("_kept", (col("_heat") == global_partition_id) & is_first)
        .filter(~col("_kept"))
        .drop("_heat", "_kept")
    )
