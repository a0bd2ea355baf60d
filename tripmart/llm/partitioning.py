"""Helpers for balanced partitioning: key ranges for ordered scans, and salted joins for skewed keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripmart.llm.expressions import array_literal, bind_once

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of an ordered key, each with roughly the same number of distinct keys.

    Unlike `repartitionByRange`, this exposes the range id as a column, so a row can be replicated to
    adjacent ranges. `starts` is a literal whose size scales with the partition count, not the row count.
    """

    starts: Column
    count: int

    @classmethod
    def sampled(cls, keys: DataFrame) -> KeyRanges:
        """Build ranges by sampling the single column of `keys`, which is read twice. Each starts at an existing key."""
        keys = keys.toDF("key")
        target_sample_size = (
            get_shuffle_partitions(keys) * RANGES_PER_PARTITION * SAMPLES_PER_RANGE
        )
        sampled_keys = keys.filter(
            pmod(xxhash64("key"), lit(keys.count() // target_sample_size + 1)) == 0
        )
        sorted_sample = (
            sampled_keys.distinct()
            .limit(2 * target_sample_size)
            .agg(sort_array(collect_list("key")).alias("keys"))
        )
        starts = F.filter("keys", lambda _, position: position % SAMPLES_PER_RANGE == 0)
        starts_json, count = sorted_sample.select(to_json(starts), size(starts)).first()
        return cls(
            from_json(lit(starts_json), ArrayType(keys.schema["key"].dataType)), count
        )

    def of(self, key: Column) -> Column:
        """Return the range id (the number of starts <= `key`) by binary search. Range 0 holds keys below all starts."""
        strides = array_literal(
            [1 << bit for bit in reversed(range(self.count.bit_length()))], "int"
        )

        def binary_search(value: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(self.starts, index + stride - 1) <= value, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        return bind_once(key, binary_search)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per `join_key`, using a salt to spread skewed keys across tasks.

    The salt is a hash of the `spread_by` column. Each lookup row is replicated only to the salt values
    that occur for its key. `df` is read twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
