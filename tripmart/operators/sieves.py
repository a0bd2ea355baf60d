"""Bloom filters that avoid shuffling rows with no join match or duplicate.

Each filter is a size-bounded bitmap with no false negatives but some false positives, so an exact join or
aggregation must follow. A saturated filter passes more rows but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitwise_not,
    call_function,
    col,
    conv,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tripmart.operators.parallelism import estimate_input_bytes

# Below this stored input size, shuffling is faster than building a Bloom filter.
SIEVED_BYTES = 2**20

# Number of bits in a Spark bitmap.
_PAGE_BITS = 32768

# Keeps the false positive rate below 1% until the filter reaches its 16 MB limit.
_BITS_PER_HASH = 24
_MAX_PAGES = 4096

# Duplicate keys are not counted up front, so the filter is sized for one per this many input bytes.
_BYTES_PER_DUPLICATE = 256


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether the input is large enough to justify the cost of building a Bloom filter."""
    return estimate_input_bytes(df) >= SIEVED_BYTES


def build_bloom_filter(
    hashes: DataFrame, expected_items: int
) -> Callable[[Column], Column]:
    """Build a Bloom filter on the `hash` column and return its membership test.

    False positives are rare for up to about `expected_items` hashes. Each hash sets three bits of one 32-bit word.
    """
    num_pages = min(expected_items * _BITS_PER_HASH // _PAGE_BITS + 1, _MAX_PAGES)
    num_words = lit(num_pages * _PAGE_BITS // 32)
    # Words are read back as big-endian, so XOR with 24 reverses the byte order.
    offsets = array(
        *[
            pmod("hash", num_words) * 32 + bit.bitwiseXOR(24)
            for bit in _bit_positions(col("hash"))
        ]
    )
    set_bits = hashes.select(explode(offsets).alias("place"))
    all_pages = hashes.sparkSession.range(num_pages, numPartitions=1).select(
        "id", lit(None)
    )
    bitmap = (
        set_bits.selectExpr(
            f"place DIV {_PAGE_BITS} AS page", f"place % {_PAGE_BITS} AS bit"
        )
        .union(all_pages)
        .repartition("page")
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bits"))
        .agg(expr("listagg(bits) WITHIN GROUP (ORDER BY page)"))
        .scalar()
    )

    def might_contain(hash_col: Column) -> Column:
        first_byte = (pmod(hash_col, num_words) * 4 + 1).cast("int")
        word = conv(F.hex(substring(bitmap, first_byte, 4)), 16, 10).cast("bigint")
        mask1, mask2, mask3 = (
            call_function("shiftleft", lit(1).cast("bigint"), bit)
            for bit in _bit_positions(hash_col)
        )
        return (
            bitwise_not(word)
            .bitwiseAND(mask1.bitwiseOR(mask2).bitwiseOR(mask3))
            .eqNullSafe(0)
        )

    return might_contain


def _bit_positions(hash_col: Column) -> list[Column]:
    return [
        shiftright(hash_col, shift).bitwiseAND(31).cast("int") for shift in (48, 53, 58)
    ]


def may_match(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows of `df` that may have a null-safe key match in `others`.

    The predicate is never null and has few false positives and no false negatives. `others` is
    scanned more than once.
    """
    schema = df.schema
    hashes = others.select(
        xxhash64(*[col(key).try_cast(schema[key].dataType) for key in keys]).alias(
            "hash"
        )
    )
    return build_bloom_filter(hashes, others.count())(xxhash64(*keys))


def find_duplicate_hashes(df: DataFrame, hash_col: Column) -> DataFrame:
    """Return each `hash` that occurs more than once. Only hashes and their counts are shuffled."""
    return (
        df.select(hash_col.alias("hash"))
        .groupBy("hash")
        .count()
        .filter("count > 1")
        .select("hash")
    )


def may_be_duplicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows that may have duplicate keys, treating nulls as equal.

    The predicate is never null and has few false positives and no false negatives. It costs one
    extra scan of `df`, which runs only when the predicate is evaluated.
    """
    hash_col = xxhash64(*keys)
    return build_bloom_filter(
        find_duplicate_hashes(df, hash_col),
        estimate_input_bytes(df) // _BYTES_PER_DUPLICATE,
    )(hash_col)
