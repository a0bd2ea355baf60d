"""Elias-Fano encoding of sorted integers, with random access (Vigna, "Quasi-succinct indices", 2013)."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

ONES_PER_SAMPLE = 256

# Header fields: value count, low-bit width, and the lengths of the three arrays that follow.
_HEADER = struct.Struct("<5Q")
_WORD = np.dtype("<u8")


@dataclass(frozen=True)
class EliasFano:
    """Stores n sorted values up to u in about 2 + log2(u / n) bits each, plus 0.25 bits each for the select index.

    `lows` holds the lowest `low_width` bits of each value. The high bits are unary-coded: value i sets bit
    `(value >> low_width) + i` of `highs`. `samples`, the select index, holds the position of every 256th set bit.
    """

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode unsigned 64-bit values. Duplicates are allowed; raises ValueError if not in ascending order."""
        values = np.ascontiguousarray(values, _WORD)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs ascending values")
        low_width = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        low_bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )[:, :low_width]
        set_positions = (values >> low_width) + np.arange(len(values), dtype=_WORD)
        high_bits = np.zeros(int(set_positions.max(initial=0)) + 1, np.uint8)
        high_bits[set_positions] = 1
        return cls(
            len(values),
            low_width,
            _words(low_bits.ravel()),
            _words(high_bits),
            set_positions[::ONES_PER_SAMPLE],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Deserialise the output of `to_bytes` without decoding the values."""
        count, low_width, *lengths = _HEADER.unpack_from(data)
        words = np.frombuffer(data, _WORD, sum(lengths), _HEADER.size)
        return cls(count, low_width, *np.split(words, np.cumsum(lengths[:-1])))

    def to_bytes(self) -> bytes:
        """Serialise the header and the three arrays as little-endian 64-bit words."""
        arrays = (self.lows, self.highs, self.samples)
        return (
            _HEADER.pack(self.count, self.low_width, *map(len, arrays))
            + np.concatenate(arrays).tobytes()
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each lookup scans only from the nearest preceding sample."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"there are only {self.count} values")
        return (self._position_of_one(indices) - indices).astype(
            _WORD
        ) << self.low_width | self._low_part(indices)

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        sample = self.samples[ranks // ONES_PER_SAMPLE]
        ones_to_skip = ranks % ONES_PER_SAMPLE
        word_index = (sample >> 6).astype(np.int64)
        word = self.highs[word_index] >> (sample & 63) << (sample & 63)
        active = np.arange(len(ranks))
        while len(
            active := active[np.bitwise_count(word[active]) <= ones_to_skip[active]]
        ):
            ones_to_skip[active] -= np.bitwise_count(word[active])
            word_index[active] += 1
            word[active] = self.highs[word_index[active]]
        prefix_popcount = (
            np.unpackbits(word.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .cumsum(1, np.uint8)
        )
        return 64 * word_index + (prefix_popcount <= ones_to_skip[:, None]).sum(axis=1)

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(indices.astype(_WORD) * self.low_width, 64)
        aligned_bits = (
            self.lows[word_index] >> bit_offset
            | self.lows[word_index + 1] << (63 - bit_offset) << 1
        )
        return aligned_bits & ((1 << self.low_width) - 1)


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so that reading the next word stays in bounds."""
    return np.packbits(np.pad(bits, (0, 128 - len(bits) % 64)), bitorder="little").view(
        _WORD
    )
