"""Detection of fixed-length duplicate substrings using the Burrows-Wheeler transform (BWT).

Longest common prefixes (LCPs) of adjacent suffixes are computed in order of increasing length, by extending
intervals backwards (Beller, Gog, Ohlebusch and Schnattinger, 2013). Stopping at the target length
leaves exactly the adjacent pairs whose LCP is at least that long. The text is treated as cyclic,
so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.arrays import run_start_mask, expand_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of a non-empty text by at least their first `depth` bytes, using generalised prefix doubling."""
    size = len(text)
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=1).astype(
        np.uint64
    )
    suffix_array, sorted_depth = np.argsort(keys), 8
    while sorted_depth < depth:
        ranks = np.empty(size, np.uint64)
        ranks[suffix_array] = np.cumsum(
            run_start_mask(keys[suffix_array]), dtype=np.uint64
        )
        rank_bits = size.bit_length()
        ranks_per_key = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix with its predecessor, capped at `limit`.

    `bwt` holds the byte preceding each suffix, with suffixes sorted to depth `limit`. Each level holds
    intervals of suffixes that share a prefix. Prepending a byte to that prefix gives an interval of the
    next level, and the LCP at its end is set to the current length unless it is already set.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _build_lf_mapping(bwt)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # A byte's first and last occurrences in an interval map to the bounds of the extended interval.
        # Intervals within a level don't overlap, so sorting pairs each start with its end.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unset = lcp[ends] == limit
        starts = starts.compress(is_unset)
        ends = ends.compress(is_unset)
        lcp[ends] = length
    return lcp[:size]


def min_by_substring(text: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum of `values` over all occurrences of its `length`-byte substring."""
    suffix_array = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(text[suffix_array - 1], length) < length
    )
    min_values = np.empty_like(values)
    min_values[suffix_array] = np.repeat(
        np.minimum.reduceat(values[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_values


def _build_lf_mapping(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last-to-first (LF) mapping and the previous and next occurrence of each row's byte."""
    size = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[sorted_rows])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sorted_rows] = np.arange(size, dtype=np.int32)
    prev_occurrence[sorted_rows] = np.where(is_run_start, -1, np.roll(sorted_rows, 1))
    next_occurrence[sorted_rows] = np.where(
        np.roll(is_run_start, -1), size, np.roll(sorted_rows, -1)
    )
    return lf_mapping, prev_occurrence, next_occurrence
