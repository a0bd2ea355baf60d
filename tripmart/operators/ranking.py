"""Window helpers for ranks and shares within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tripmart.functions.columns import ColumnOrName


def running(keys: Sequence[ColumnOrName], *order_by: ColumnOrName) -> WindowSpec:
    """Return a cumulative window from a group's first row through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def share_of_total(value: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return each row's share of its group total. Intended for aggregated rows, as each group runs in one task."""
    return try_divide(value, F.sum(value).over(Window.partitionBy(*keys)))


def cumulative_share(
    value: ColumnOrName, keys: Sequence[str], order_by: ColumnOrName
) -> Column:
    """Like `share_of_total`, but for the running total through the current row."""
    return F.sum(value).over(running(keys, order_by)) / F.sum(value).over(
        Window.partitionBy(*keys)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows per group, numbered in `place`. Tasks apply the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
