"""Minimizers (Roberts et al., 2004): one seed per text window, guaranteed to match for identical windows."""

from __future__ import annotations

from functools import cache

import numpy as np

from tripmart.llm.arrays import GOLDEN_RATIO_64, run_start_mask

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 14


def seeds_per_window(window_size: int) -> int:
    """Return the number of candidate seed positions in a window. A seed is half the window length."""
    return window_size // 2 + 1


def find_minimizer_runs(
    content: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all `window_size`-byte windows of the texts into consecutive runs that share a seed.

    Returns each run's start position, window count and seed. A window's seed is the minimum hash of
    its half-length substrings, so it depends only on the window's bytes. Windows never cross text
    boundaries.
    """
    n_candidates = seeds_per_window(window_size)
    # Windows starting at or after these positions would extend past the end of their text.
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_size + 1)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    starts = [np.zeros(0, np.int64)]
    seeds = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(content) - window_size + 1, _CHUNK_SIZE):
        min_hashes = _sliding_minimum(
            _compute_rolling_hashes(
                content[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
                window_size - n_candidates + 1,
            ),
            n_candidates,
        )
        boundaries = np.flatnonzero(
            run_start_mask(min_hashes)
            | is_boundary[chunk_start : chunk_start + len(min_hashes)]
        )
        starts.append(boundaries + chunk_start)
        seeds.append(min_hashes[boundaries])
    starts = np.concatenate(starts)
    seeds = np.concatenate(seeds)
    window_counts = np.diff(starts, append=len(content) - window_size + 1)
    in_bounds = starts < np.repeat(
        start_limits, np.diff(np.searchsorted(starts, offsets))
    )
    return starts[in_bounds], window_counts[in_bounds], seeds[in_bounds]


def _compute_rolling_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of the `length` bytes at each position."""
    powers, inverse_powers = _compute_hash_powers(_CHUNK_SIZE + 2 * length)
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers[1 : len(content) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(content) - length + 1
    ]


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)), np.cumprod(
        np.full(count, inverse)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
