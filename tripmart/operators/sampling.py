"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, substring

from tripmart.functions.exact import int_div
from tripmart.operators.joins import join_null_safe
from tripmart.operators.ranking import running
from tripmart.sources.scratch import materialize

_RANGE_DIGITS = 3


def stratified_sample_by_hash(
    df: DataFrame, strata: Sequence[str], hash_col: str, one_in: int
) -> DataFrame:
    """Sample the ceil(n / `one_in`) rows with the lowest hexadecimal hash from each stratum of n rows.

    `sample_weight` is the number of rows that each sampled row represents. To avoid sorting a whole
    stratum, its rows are counted in 4096 hash-prefix buckets to derive a quota per bucket. Only
    buckets with a positive quota are shuffled and ranked, each independently.
    """
    bucket_keys = [*strata, "_range"]
    bucketed_df = df.withColumn("_range", substring(hash_col, 1, _RANGE_DIGITS))
    stratum_size = F.sum("count").over(Window.partitionBy(*strata))
    sample_size = int_div(stratum_size + (one_in - 1), one_in)
    preceding_count = F.sum("count").over(running(strata, "_range")) - col("count")
    quotas = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (sample_size - preceding_count).alias("_quota"),
            (stratum_size / sample_size).alias("sample_weight"),
        )
        .filter(col("_quota") > 0)
    )
    return (
        join_null_safe(bucketed_df, materialize(quotas, "quotas"), bucket_keys)
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*bucket_keys).orderBy(hash_col)),
        )
        .filter(col("_place") <= col("_quota"))
        .drop("_range", "_quota", "_place")
    )
