"""Byte-pair encoding merges with seeded BPE-dropout (based on Provilkov, Emelianenko and Voita, 2020).

Every adjacent symbol pair that forms a piece is a merge candidate. Candidates are popped from a
priority queue by rank, leftmost first on ties. A hash of the position key and piece id decides whether
a merge is skipped; otherwise it is applied and creates new candidates with both neighbours.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Mapping

import numpy as np
import pandas as pd

from tripmart.llm.arrays import splitmix64

NO_PIECE = -1
ABSORBED = -2

# Length buckets for vectorized merging. Runs in the same bucket are processed together as rows of a matrix.
_WIDTHS = (1, 3, 5, 8, 12, 20, 64)
_NEVER = np.iinfo(np.int32).max
_PAIRS_PER_PROBE = 4096


class MergeTable:
    """Lookup table of BPE merge rules and their ranks, built from piece ids and scores."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        pairs = {pair: NO_PIECE for piece in ids for pair in itertools.pairwise(piece)}
        pairs |= {
            (piece[:split], piece[split:]): ids[piece]
            for piece in ids
            for split in range(1, len(piece))
        }
        self._by_key = {
            ids[a] << 32 | ids[b]: merged
            for (a, b), merged in pairs.items()
            if a in ids and b in ids
        }
        self._keys = pd.Index(self._by_key.keys(), np.int64)
        # Both arrays end with a sentinel entry for index -1, which means "not found".
        self._merged = np.array([*self._by_key.values(), NO_PIECE], np.int32)
        self.ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], _NEVER
        ).astype(np.int32)

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol pair's merged piece id, and whether the symbols are adjacent in any piece."""
        indices = self._keys.get_indexer(left.astype(np.int64) << 32 | right)
        return self._merged[indices], indices >= 0

    def piece_of(self, left: int, right: int) -> int:
        """Return the merged piece id for a single pair, or `NO_PIECE` if there is none."""
        return self._by_key.get(int(left) << 32 | int(right), NO_PIECE)

    def next_break(self, symbols: np.ndarray, start: int) -> int:
        """Return the first boundary at or after `start` (>= 1) that no piece can span, or `len(symbols)` if none."""
        for chunk_start in range(start, len(symbols), _PAIRS_PER_PROBE):
            chunk = symbols[chunk_start - 1 : chunk_start + _PAIRS_PER_PROBE]
            if not (joinable := self.look_up(chunk[:-1], chunk[1:])[1]).all():
                return chunk_start + int(joinable.argmin())
        return len(symbols)


class BpeMerger:
    """Applies BPE merges to character `symbols` in place. `keys` holds a 64-bit dropout key per position."""

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        self._table = table
        self._symbols = symbols
        self._keys = keys
        self._skip_below = round(dropout * (1 << 32))
        # Doubly linked lists of active symbols, terminated by -1. A trailing sentinel makes -1 safe to index.
        self._following = np.arange(1, len(symbols) + 2)
        self._preceding = np.arange(-1, len(symbols))
        self._offers, self._joinable = table.look_up(symbols, np.roll(symbols, -1))

    def work_off(self, offsets: np.ndarray) -> None:
        """Apply the merges, storing each piece id at its first character's position and `ABSORBED` at the rest.

        Merges never cross text boundaries (`offsets`) or join characters that are not adjacent in any
        piece, so the runs between those boundaries are processed independently.
        """
        is_boundary = np.append(True, ~self._joinable)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        self._preceding[starts] = self._following[boundaries[1:] - 1] = -1
        for prev_width, width in itertools.pairwise(_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._work_off_together(starts[in_bucket], lengths[in_bucket], width)
        for start, length in zip(
            starts[lengths > _WIDTHS[-1]], lengths[lengths > _WIDTHS[-1]]
        ):
            self._work_off_alone(start, start + length)

    def _work_off_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        positions = np.arange(width)
        rank_matrix = self._table.ranks[
            self._offers.take(starts[:, None] + positions, mode="clip")
        ]
        rank_matrix[positions >= lengths[:, None] - 1] = _NEVER
        while len(starts):
            best_cols = rank_matrix.argmin(axis=1)
            active_rows = np.flatnonzero(
                rank_matrix.ravel()[np.arange(0, rank_matrix.size, width) + best_cols]
                < _NEVER
            )
            rank_matrix = rank_matrix.take(active_rows, axis=0)
            starts = starts[active_rows]
            flat_ranks = rank_matrix.ravel()
            flat_offsets = np.arange(0, rank_matrix.size, width) - starts
            left = starts + best_cols[active_rows]
            flat_ranks[left + flat_offsets] = _NEVER
            accepted = np.flatnonzero(~self._is_skipped(left))
            left = left[accepted]
            flat_offsets = flat_offsets[accepted]
            flat_ranks[self._following[left] + flat_offsets] = _NEVER
            for first, second in self._merge(left):
                valid_pairs = np.flatnonzero((first >= 0) & (second >= 0))
                first = first[valid_pairs]
                second = second[valid_pairs]
                self._offers[first] = candidates = self._table.look_up(
                    self._symbols[first], self._symbols[second]
                )[0]
                flat_ranks[first + flat_offsets[valid_pairs]] = self._table.ranks[
                    candidates
                ]

    def _work_off_alone(self, start: int, end: int) -> None:
        """Merge a single long run, using a heap to avoid quadratic cost.

        Dropout decisions are computed lazily: when one is needed, all pending ones are computed in one call.
        """
        ranks = self._table.ranks
        candidates = self._offers
        symbols = self._symbols
        initial_candidates = candidates[start : end - 1]
        heap = sorted(
            zip(
                ranks[initial_candidates].tolist(),
                range(start, end),
                initial_candidates.tolist(),
            )
        )
        pending = set(range(start, end - 1))
        skipped = np.zeros(end - start, bool)
        while heap and heap[0][0] < _NEVER:
            _, left, piece = heapq.heappop(heap)
            if candidates[left] != piece or symbols[left] == ABSORBED:
                continue
            if left in pending:
                positions = np.fromiter(pending, np.int64)
                pending = set()
                skipped[positions - start] = self._is_skipped(positions)
            if not skipped[left - start]:
                for first, second in self._merge(left):
                    if first >= 0 and second >= 0:
                        candidates[first] = piece = self._table.piece_of(
                            symbols[first], symbols[second]
                        )
                        heapq.heappush(heap, (int(ranks[piece]), int(first), piece))
                        pending.add(int(first))

    def _is_skipped(self, left: np.ndarray) -> np.ndarray:
        return (
            splitmix64(self._keys[left] + self._offers[left].astype(np.uint64)) >> 32
            < self._skip_below
        )

    def _merge(self, left: np.ndarray | int) -> tuple[tuple, tuple]:
        """Merge the symbols at `left` with their successors and return the two newly adjacent position pairs."""
        right = self._following[left]
        after = self._following[right]
        self._symbols[left], self._symbols[right] = self._offers[left], ABSORBED
        self._following[left], self._preceding[after] = after, left
        return (self._preceding[left], left), (left, after)
