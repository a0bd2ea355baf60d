"""SimHash near-duplicate detection using multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripmart.llm.arrays import flatten_values
from tripmart.llm.components import with_component_minimum, build_spanning_stars
from tripmart.llm.expressions import array_literal
from tripmart.llm.partitioning import salted_join
from tripmart.llm.workers import Arrays, add_columns, prepare_workers
from tripmart.operators.parallelism import ensure_min_partitions
from tripmart.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# At or above this many distinct fingerprints, collisions in 21-bit segments cost more than probing 32-bit segments.
WIDE_SEGMENTS_THRESHOLD = 1 << 27

# Chunk size, in bytes, for splitting long texts into words.
_STRETCH = 1 << 20
_WHITESPACE_OR_END_PATTERN = re.compile(rb"\s|\Z")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the fingerprint of UTF-8 text as a signed integer: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Each shingle, including duplicates,
    is joined with spaces and hashed with XXH64. Text with fewer than `shingle_words` words forms a single
    shingle, and text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, shingles),
                itertools.repeat(HASH_SEED),
            ),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "big", signed=True
    )


def with_simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace the `fingerprint` column with the `simhash` of `text`. Null text is treated as empty."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> Arrays:
        return {
            "fingerprint": [
                simhash(text or b"", shingle_words) for text in texts.to_pylist()
            ]
        }

    return add_columns(
        docs, compute_fingerprints, "fingerprint long", col("text").cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are linked, and groups are formed transitively. The
    search is exact. Identical fingerprints are searched once, so duplicates add no search cost.

    Null text and text with no words have fingerprint 0 and are linked as usual. Text is never truncated.
    Duplicate rows are preserved. Rows with a null id are returned, but `component_id` is null only if
    every id in the group is null. Other columns are ignored, and empty input produces no rows.
    """
    doc_fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.select(
        col("node").alias("fingerprint"), col("minimum.doc_id").alias("component_id")
    )
    labeled_docs = salted_join(
        doc_fingerprints, component_ids, "fingerprint", spread_by="identity"
    )
    return labeled_docs.select("identity.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest `doc_id` is kept. Null ids sort last, and ties are broken by row hashes.
    Rows with the same id and text are deduplicated map-side, before the shuffle.
    """
    doc_fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    # Use a string join key: a struct key would be cast for the join, reshuffling the deduplicated texts.
    canonical_keys = groups.filter(col("identity") == col("minimum")).select(
        col("identity").cast("string")
    )
    keyed_docs = docs.select(
        _document_sort_key().cast("string"), struct("*").alias("row")
    )
    if not doc_fingerprints.groupBy("identity").count().filter("count > 1").isEmpty():
        keyed_docs = keyed_docs.groupBy("identity").agg(
            min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        )
    return keyed_docs.join(canonical_keys, "identity", "left_semi").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    cell_rows: int = 256,
) -> DataFrame:
    """Return (`source`, `target`) edges connecting the distinct 64-bit `node`s within Hamming distance `max_distance`.

    Any such pair is close in at least one of the `segments`, so each node probes a small Hamming
    ball in each segment's hash table, and candidates are verified on all bits. Hot buckets are
    split into cells of about `cell_rows` rows, all of which are probed. Each task reduces its matches to
    spanning stars, which preserves the exact components without emitting every pair in a dense group.
    """
    segments = segments or (3 if fingerprints.count() < WIDE_SEGMENTS_THRESHOLD else 2)
    if max_distance < 0 or not 2 <= segments <= FINGERPRINT_BITS:
        raise ValueError(
            "the distance can't be negative, and there are 2 to 64 segments"
        )
    bucket_keys, flip_masks = zip(*_iter_segment_tables(segments, max_distance))
    indexed = fingerprints.select(
        "node", posexplode(array(*bucket_keys)).alias("segment", "entry")
    )
    cell_counts = indexed.groupBy("entry").agg(
        ceil(F.count("*") / cell_rows).alias("cells")
    )
    # Materialize the hot buckets so Spark knows their size and can use a broadcast join when they are few.
    hot_buckets = materialize(cell_counts.filter("cells > 1"), "crowded-entries")
    num_cells = coalesce("cells", lit(1))
    hash_table = (
        indexed.join(hot_buckets, "entry", "left")
        .groupBy("entry", pmod(xxhash64("node"), num_cells).alias("cell"))
        .agg(collect_list("node").alias("members"))
    )
    # For each pair of neighboring buckets, only the one with the lower key needs to probe the other.
    probe_key = col("entry").bitwiseXOR(col("flips"))
    probes = (
        indexed.withColumn(
            "flips", explode(array_literal(flip_masks, "array<long>")[col("segment")])
        )
        .filter(probe_key >= col("entry"))
        .select("node", probe_key.alias("entry"))
        .join(hot_buckets, "entry", "left")
        .select("node", "entry", explode(sequence(lit(0), num_cells - 1)).alias("cell"))
    )
    neighbors = F.filter(
        "members",
        lambda member: bit_count(member.bitwiseXOR(col("node"))).between(
            1, max_distance
        ),
    )
    matches = probes.join(hash_table, ["entry", "cell"]).select(
        "node", neighbors.alias("close")
    )
    prepare_workers(fingerprints.sparkSession)
    return matches.mapInArrow(_sparsify_edges, "source long, target long")


def _iter_shingle_chunks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield all shingles of a text in bounded chunks, carrying each chunk's trailing words into the next."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _WHITESPACE_OR_END_PATTERN.search(text, start + _STRETCH).start()
        words, start = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split(),
            end,
        )
        has_full_shingle |= len(words) >= shingle_words
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if words and not has_full_shingle:
        yield [words]


def _document_sort_key() -> Column:
    """Build the key that identifies documents and sorts them by id (nulls last), then by text hash."""
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("identity")


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and distinct fingerprints with their lowest `identity` and component `minimum`."""
    doc_fingerprints = with_simhash(
        ensure_min_partitions(docs.select("doc_id", "text")), shingle_words
    ).select(_document_sort_key(), "fingerprint")
    doc_fingerprints = materialize(doc_fingerprints, "simhashes")
    nodes = doc_fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("identity").alias("identity")
    )
    nodes = materialize(nodes, "fingerprints")
    return doc_fingerprints, with_component_minimum(
        nodes, find_hamming_edges(nodes, max_distance), "identity"
    )


def _iter_segment_tables(
    segments: int, max_distance: int
) -> Iterator[tuple[Column, list[int]]]:
    """Yield the bucket key expression and the Hamming ball's XOR masks for each segment that must be searched.

    The values of `radius + 1` sum to `max_distance + 1`, so a pair outside every ball exceeds `max_distance`.
    """
    for segment in range(min(segments, max_distance + 1)):
        start_bit = FINGERPRINT_BITS * segment // segments
        end_bit = FINGERPRINT_BITS * (segment + 1) // segments
        width, radius = end_bit - start_bit, (max_distance - segment) // segments
        bucket_key = shiftrightunsigned("node", start_bit).bitwiseAND(
            (1 << width) - 1
        ) + (segment << 32)
        flip_positions = (
            bits
            for count in range(radius + 1)
            for bits in itertools.combinations(range(width), count)
        )
        yield bucket_key, [sum(1 << bit for bit in bits) for bits in flip_positions]


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbors, offsets = flatten_values(batch["close"])
        nodes, roots = build_spanning_stars(
            np.repeat(batch["node"].to_numpy(), np.diff(offsets)), neighbors
        )
        yield pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)
