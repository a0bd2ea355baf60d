"""Partitioning of documents into task-sized blocks, with skew handling for heavily duplicated rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tripmart.llm.partitioning import get_shuffle_partitions

# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
ROW_BYTES = 64


@dataclass(frozen=True)
class BlockPlan:
    """The number of blocks required, and whether the duplicates of any one `doc_id` exceed the block size."""

    count: int
    has_hot_id: bool

    @classmethod
    def measure(cls, docs: DataFrame, block_bytes: int) -> BlockPlan:
        """Plan blocks of about `block_bytes` in a single scan. Only IDs and sizes are shuffled."""
        row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        sizes_by_id = docs.groupBy("doc_id").agg(
            F.sum(row_size).alias("bytes"),
            (F.sum(row_size) - F.max(row_size)).alias("further"),
        )
        total_bytes, max_duplicate_bytes = sizes_by_id.agg(
            F.sum("bytes"), F.max("further")
        ).first()
        return cls(
            math.ceil((total_bytes or 1) / block_bytes),
            (max_duplicate_bytes or 0) > block_bytes,
        )

    def of(self, *columns: str) -> Column:
        """Return a `block` column that hash-partitions rows by `columns`."""
        return pmod(xxhash64(*columns), lit(self.count)).alias("block")

    def tell_apart(self, docs: DataFrame) -> DataFrame:
        """Apply `number_duplicates` if any `doc_id` is a hot key; otherwise return `docs` unchanged."""
        return number_duplicates(docs) if self.has_hot_id else docs


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index among identical rows, without shuffling them all to one task.

    Duplicates are counted before the shuffle, then n copies are regenerated in about sqrt(n) chunks
    spread across tasks. The numbering is independent of row order, so task retries are deterministic.
    """
    count = col("count")
    chunk_start = col("first")
    chunk_size = ceil(sqrt(count))
    row_counts = df.select(struct("*").alias("row")).groupBy("row").count()
    duplicates = (
        row_counts.filter(count > 1)
        .withColumn("first", explode(sequence(lit(0), count - 1, chunk_size)))
        .repartition(get_shuffle_partitions(df), "row", "first")
        .select(
            "row",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)
            ).alias("copy"),
        )
    )
    return duplicates.union(row_counts.filter(count == 1).select("row", lit(0))).select(
        "row.*", "copy"
    )


def sort_documents(block: pa.Table) -> pa.Table:
    """Sort a block by `doc_id` and `text` so that row order doesn't depend on the shuffle."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
