"""Suffix-array deduplication: remove substrings that also appear in an earlier document.

A suffix array of the whole corpus is too large for one task, so the corpus is sharded such that
identical windows of `min_bytes` always land in the same shard:

1. Documents are partitioned into blocks, and each block counts the minimizer seeds of its windows.
2. A seed that occurs once has no duplicate window. Every other seed is assigned a shard by the position
   of its first occurrence, so a duplicated passage is shuffled as one excerpt instead of one per seed.
3. Each block sends the excerpts around those seeds to their shards.
4. Each shard finds identical windows using a Burrows-Wheeler transform and reports the later occurrences.
5. Each block removes the reported spans.

Hashes only determine where bytes are compared, so collisions affect performance but not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tripmart.llm.arrays import (
    as_binary,
    as_lists,
    run_start_mask,
    expand_ranges,
    flatten_bytes,
    flatten_values,
    splitmix64,
    lengths_to_offsets,
)
from tripmart.llm.blocks import BlockPlan, sort_documents, number_duplicates
from tripmart.llm.burrows_wheeler import min_by_substring
from tripmart.llm.minimizers import find_minimizer_runs, seeds_per_window
from tripmart.llm.partitioning import salted_join
from tripmart.llm.workers import Arrays, map_cogroups, map_groups
from tripmart.sources.scratch import materialize

SHARDS_PER_BLOCK = 4
BLOCKS_PER_BUCKET = 3

# Seeds that first occur within a range of this many bytes may be routed to a shard together.
MAX_RUN_LENGTH = 4096

_SHARD_BY_WINDOW = -1
_MAX_DOC_ID = np.iinfo(np.int64).max

_SEEDS_SCHEMA = (
    "bucket long, block long, tags array<int>, starts array<int>, counts array<int>"
)
_ROUTES_SCHEMA = "block long, seeds array<long>, shards array<int>"
_EXCERPTS_SCHEMA = (
    "shard long, block long, doc_id long, start long, end long, content binary"
)
_SPANS_SCHEMA = "block long, start long, end long"
_RESULT_SCHEMA = "text string, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove from `text` every substring of length `min_bytes` that also appears in a document with a lower `doc_id`.

    Substrings are matched on the input's UTF-8 bytes, never cross documents, and may overlap. Every row is
    returned with its original columns plus the following, which replace any of the same name:

    - `n_bytes`: the size of the original text.
    - `removed`: the maximal removed byte spans, from `start` (inclusive) to `end` (exclusive).
    - `kept_bytes`: the remaining bytes.
    - `text`: the remaining text, excluding partial characters left at span boundaries.

    Null text has zero bytes and stays null. Text is searched in full regardless of length. Duplicates within
    a document, or between rows with the same id, are retained. Null ids sort last. Empty input produces no
    rows. Task memory scales with `block_bytes` and the longest text, not with the number of duplicate rows.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    added_cols = StructType.fromDDL(_RESULT_SCHEMA).names[1:]
    docs = docs.drop(*added_cols)
    rows = docs.select(
        col("doc_id").cast("long"),
        "text",
        struct("*").dropFields("text").alias("others"),
    )
    blocks = BlockPlan.measure(rows, block_bytes)
    deduped = (_dedup_distinct_rows if blocks.has_hot_id else _dedup_all_rows)(
        rows, blocks, min_bytes, block_bytes
    )
    original_cols = [
        col(name) if name.lower() == "text" else col("others")[name].alias(name)
        for name in docs.columns
    ]
    return deduped.select(*original_cols, *added_cols)


def _dedup_all_rows(
    rows: DataFrame, blocks: BlockPlan, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Run substring deduplication on every row and return `others` with the result columns."""
    finder = _DuplicateSpanFinder(
        min_bytes, blocks.count, block_bytes // SHARDS_PER_BLOCK
    )
    # All three passes over the blocks reuse the same shuffle.
    block_rows = rows.select(blocks.of("doc_id", "text"), "*")
    seeds = map_groups(block_rows, "block", finder.count_seeds, _SEEDS_SCHEMA)
    routes = map_groups(seeds, "bucket", finder.route_seeds, _ROUTES_SCHEMA)
    excerpts = map_cogroups(
        block_rows, routes, ["block"], finder.cut_excerpts, _EXCERPTS_SCHEMA
    )
    spans = map_groups(excerpts, "shard", finder.find_spans, _SPANS_SCHEMA)
    schema = StructType(
        [block_rows.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return map_cogroups(block_rows, spans, ["block"], _remove_spans, schema)


def _dedup_distinct_rows(
    rows: DataFrame, blocks: BlockPlan, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Run `_dedup_all_rows` on distinct (id, text) pairs and join the results back to every row."""
    join_key = to_json(struct("doc_id", sha2("text", 256)))
    distinct_rows = materialize(
        rows.select("doc_id", "text").distinct().withColumn("others", join_key),
        "distinct-texts",
    )
    results = _dedup_all_rows(
        distinct_rows, blocks, min_bytes, block_bytes
    ).withColumnRenamed("others", "key")
    keyed_rows = number_duplicates(rows.select(join_key.alias("key"), "others"))
    keyed_rows = keyed_rows.withColumn(
        "copy", xxhash64("copy", col("others").cast("string"))
    )
    return salted_join(keyed_rows, results, "key", spread_by="copy")


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Pipeline stages for finding duplicate spans. Positions are byte offsets from the start of a block's first text."""

    min_bytes: int
    blocks: int
    shard_bytes: int

    @property
    def shards(self) -> int:
        return self.blocks * SHARDS_PER_BLOCK

    def count_seeds(self, block: pa.Table) -> Arrays:
        """Return a block's distinct seeds with their first positions and counts, one row per bucket."""
        starts, window_counts, seeds = self._runs(
            *flatten_bytes(sort_documents(block)["text"])
        )
        order = np.argsort(seeds)
        group_starts = np.flatnonzero(run_start_mask(seeds[order]))
        seeds = seeds[order[group_starts]]
        # Periodic text produces a long run with a single seed, so count such a run as multiple occurrences.
        counts = np.add.reduceat(
            -(-window_counts[order] // seeds_per_window(self.min_bytes)), group_starts
        )
        columns = {
            "tags": seeds,
            "starts": np.minimum.reduceat(starts[order], group_starts),
            "counts": counts,
        }
        rows = _collect_lists_by_key(
            "bucket",
            seeds >> 32,
            {name: values.astype(np.int32) for name, values in columns.items()},
        )
        return {
            **rows,
            "block": np.full(len(rows["bucket"]), block["block"][0].as_py()),
        }

    def route_seeds(self, bucket: pa.Table) -> Arrays:
        """Assign a shard to each repeated seed and return the assignments grouped by block.

        More frequent seeds are grouped over shorter byte ranges. A hot seed that would overload
        a shard on its own is marked to have its windows sharded individually.
        """
        bucket = bucket.sort_by("block")
        tags, offsets = flatten_values(bucket["tags"])
        block_ids = np.repeat(bucket["block"].to_numpy(), np.diff(offsets))
        # Sorting the tag and row index packed into one integer is much faster than an argsort.
        packed_keys = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
        order = packed_keys & 0xFFFFFFFF
        group_starts = np.flatnonzero(run_start_mask(packed_keys >> 32))
        counts = np.add.reduceat(
            flatten_values(bucket["counts"])[0][order], group_starts, dtype=np.int64
        )
        is_repeated = counts > 1
        group_starts, group_sizes, counts = (
            group_starts[is_repeated],
            np.diff(group_starts, append=len(order))[is_repeated],
            counts[is_repeated],
        )

        bytes_per_occurrence = self.shard_bytes / counts
        range_bits = np.log2(np.clip(bytes_per_occurrence, 1, MAX_RUN_LENGTH)).astype(
            np.int64
        )
        first_positions = (
            block_ids[order[group_starts]] << 32
            | flatten_values(bucket["starts"])[0][order[group_starts]]
        )
        shards = (
            splitmix64(
                splitmix64(first_positions >> range_bits) + splitmix64(range_bits)
            )
            % self.shards
        ).astype(np.int32)
        shards[bytes_per_occurrence < self.min_bytes] = _SHARD_BY_WINDOW

        rows = order[expand_ranges(group_starts, group_sizes)]
        block_order = np.argsort(rows)
        rows = rows[block_order]
        seeds = (
            bucket["bucket"][0].as_py() << 32 | tags[rows].astype(np.int64) & 0xFFFFFFFF
        )
        return _collect_lists_by_key(
            "block",
            block_ids[rows],
            {"seeds": seeds, "shards": np.repeat(shards, group_sizes)[block_order]},
        )

    def cut_excerpts(self, block: pa.Table, routes: pa.Table) -> Arrays:
        """Extract the byte ranges of a block whose windows share a shard. Known duplicates are emitted without content."""
        block = sort_documents(block)
        content, offsets = flatten_bytes(block["text"])
        doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()

        def build_excerpts(
            starts: np.ndarray, window_counts: np.ndarray, shards: np.ndarray
        ) -> pa.Table:
            sizes = window_counts + self.min_bytes - 1
            columns = {
                "shard": shards.astype(np.int64),
                "block": np.full(len(starts), block["block"][0].as_py()),
                "doc_id": doc_ids[np.searchsorted(offsets, starts, side="right") - 1],
                "start": starts,
                "end": starts + sizes,
                "content": _slice_bytes(content, starts, sizes),
            }
            return pa.table(columns)

        starts, window_counts, seeds = self._runs(content, offsets)
        route_indices = pd.Index(flatten_values(routes["seeds"])[0]).get_indexer(seeds)
        has_route = route_indices >= 0
        starts, window_counts, shards = (
            starts[has_route],
            window_counts[has_route],
            flatten_values(routes["shards"])[0][route_indices[has_route]],
        )
        group_starts = np.flatnonzero(
            run_start_mask(shards)
            | (starts != np.roll(starts + window_counts, 1))
            | np.isin(starts, offsets)
        )
        candidates, duplicates = _split_duplicate_excerpts(
            build_excerpts(
                starts[group_starts],
                np.add.reduceat(window_counts, group_starts),
                shards[group_starts],
            )
        )

        is_hot = candidates["shard"].to_numpy() == _SHARD_BY_WINDOW
        starts, ends = (
            candidates["start"].to_numpy()[is_hot],
            candidates["end"].to_numpy()[is_hot],
        )
        starts = expand_ranges(starts, ends - starts - self.min_bytes + 1)
        hashes = np.zeros(len(starts), np.uint64)
        for byte_offset in range(self.min_bytes):
            hashes = hashes * 257 + content[starts + byte_offset]
        hot_candidates, hot_duplicates = _split_duplicate_excerpts(
            build_excerpts(
                starts, np.ones_like(starts), splitmix64(hashes) % self.shards
            )
        )

        duplicates = pa.concat_tables([duplicates, hot_duplicates])
        starts, ends = _merge_spans(
            duplicates["start"].to_numpy(), duplicates["end"].to_numpy(), offsets
        )
        block_ids = np.full(len(starts), block["block"][0].as_py())
        duplicate_spans = pa.table(
            {"shard": block_ids, "block": block_ids, "start": starts, "end": ends}
        )
        output = pa.concat_tables(
            [candidates.filter(~is_hot), hot_candidates, duplicate_spans],
            promote_options="default",
        )
        return dict(zip(output.column_names, output.columns))

    def find_spans(self, shard: pa.Table) -> Arrays:
        """Return the spans covered by a shard's duplicate windows."""
        candidates, duplicates = _split_duplicate_excerpts(
            shard.filter(shard["content"].is_valid())
        )
        span_tables = [
            shard.filter(shard["content"].is_null()),
            duplicates,
            *([self._repeated(candidates)] if len(candidates) else []),
        ]
        return {
            name: np.concatenate([table[name].to_numpy() for table in span_tables])
            for name in ("block", "start", "end")
        }

    def _repeated(self, excerpts: pa.Table) -> pa.Table:
        content, offsets = flatten_bytes(excerpts["content"])
        sizes = np.diff(offsets)
        is_window_start = np.repeat(offsets[1:] - self.min_bytes, sizes) >= np.arange(
            len(content)
        )
        doc_ids = np.where(
            is_window_start,
            np.repeat(excerpts["doc_id"].to_numpy(), sizes),
            _MAX_DOC_ID,
        )
        positions = np.flatnonzero(
            is_window_start
            & (min_by_substring(content, doc_ids, self.min_bytes) < doc_ids)
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(rows) | run_start_mask(positions - np.arange(len(positions)))
        )
        starts = (excerpts["start"].to_numpy() - offsets[:-1])[
            rows[run_starts]
        ] + positions[run_starts]
        ends = starts + np.diff(run_starts, append=len(positions)) + self.min_bytes - 1
        return pa.table(
            {
                "block": excerpts["block"].take(rows[run_starts]),
                "start": starts,
                "end": ends,
            }
        )

    def _runs(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the minimizer runs, with each seed hashed to a bucket and a 32-bit tag within that bucket."""
        starts, window_counts, seeds = find_minimizer_runs(
            content, offsets, self.min_bytes
        )
        seeds = splitmix64(seeds)
        num_buckets = -(-self.blocks // BLOCKS_PER_BUCKET)
        return (
            starts,
            window_counts,
            ((seeds >> 32) * num_buckets >> 32 << 32 | seeds & 0xFFFFFFFF).astype(
                np.int64
            ),
        )


def _remove_spans(block: pa.Table, spans: pa.Table) -> Arrays:
    block = sort_documents(block)
    content, offsets = flatten_bytes(block["text"])
    starts, ends = _merge_spans(
        spans["start"].to_numpy(), spans["end"].to_numpy(), offsets
    )
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    removed = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    kept_bytes = _without(content, offsets, starts, ends)

    # Extend spans to character boundaries. A UTF-8 character has up to three continuation bytes.
    is_continuation = np.append(content & 0xC0 == 0x80, False)
    is_continuation[offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    valid_utf8 = _without(content, offsets, *_merge_spans(starts, ends, offsets))
    masked_indices = pa.array(
        np.arange(len(block)), mask=block["text"].is_null().to_numpy()
    )
    return {
        "others": block["others"],
        "text": valid_utf8.cast(pa.large_string(), safe=False).take(masked_indices),
        "n_bytes": np.diff(offsets),
        "removed": as_lists(removed, span_offsets),
        "kept_bytes": kept_bytes,
    }


def _split_duplicate_excerpts(excerpts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split excerpts into candidates to search and exact duplicates of a lower-id excerpt, which are removed in full."""
    encoded = excerpts["content"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = excerpts["doc_id"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = min_doc_ids[content_ids] < doc_ids
    return excerpts.filter(~is_duplicate), excerpts.filter(is_duplicate)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts - np.append(-1, ends)[:-1]
    is_new_span = (gaps > 0) | (gaps == 0) & np.isin(starts, offsets)
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _without(
    content: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given spans removed. Spans must be sorted and must not overlap or cross texts."""
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return as_binary(
        content[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def _slice_bytes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    raw = content.tobytes()
    return pa.array(
        [
            raw[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )


def _collect_lists_by_key(
    key_name: str, sorted_keys: np.ndarray, columns: Arrays
) -> Arrays:
    """Return one row per key, with each column's values collected into a list."""
    group_starts = np.flatnonzero(run_start_mask(sorted_keys))
    offsets = np.append(group_starts, len(sorted_keys))
    return {
        key_name: sorted_keys[group_starts],
        **{column: as_lists(values, offsets) for column, values in columns.items()},
    }
