"""Tokenize text with a `tokenizers` vocabulary, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import itertools
import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmart.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)

# Token ids in binary columns are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker resets its cache once the cached words and token ids exceed this size.
MEMORY_BYTES = 80 << 20

_SLOT_BITS = 23
_WORDS_PER_LOOKUP = 400_000
_WORDS_PER_CALL = 256

# Word boundaries fall between a visible character and a space or line feed, and between a letter and this punctuation.
_WHITESPACE = " \n"
_PUNCTUATION = ".,;:!?#$%&*"

# The separator contains a word boundary, so it cannot occur within a word.
_SEPARATOR = "\0a \1"

# Tokenizer pipeline steps that are known never to operate across these word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPERS = ({"type": "ByteLevel", "add_prefix_space": False},)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Broadcast it before first use, while it is only the size of the vocabulary file. Each worker then keeps its
    own bounded word cache. Falls back to encoding full texts if the tokenizer may merge across word boundaries.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.works_by_word = _supports_word_caching(json.loads(self._definition))
        self._memory: _WordTokenCache | None = None

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and offsets. Nulls are treated as empty."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self.works_by_word
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    @cached_property
    def largest_id(self) -> int:
        """The maximum token id in the vocabulary, excluding the internal separator token."""
        return max(self._tokenizer.get_vocab().values()) - self.works_by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since a Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens([_SEPARATOR] if self.works_by_word else [])
        return tokenizer

    def _encode_whole(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _encode_by_word(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = _find_word_boundaries(content)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = (
            bounds[start : start + _WORDS_PER_LOOKUP + 1]
            for start in range(0, len(bounds), _WORDS_PER_LOOKUP)
        )
        encoded, word_offsets = flatten_bytes(
            pa.concat_arrays([self._look_up(content, chunk) for chunk in chunks])
        )
        return (
            encoded.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(bounds, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, content: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if self._memory is None or self._memory.is_full():
            self._memory = _WordTokenCache()
        return self._memory.ids_of(
            content[bounds[0] : bounds[-1]], bounds - bounds[0], self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words joined by a separator token, as one long text tokenizes much faster than many short ones."""
        joined = b"".join(
            [
                word + _SEPARATOR.encode()
                for word in words.to_numpy(zero_copy_only=False)
            ]
        )
        [encoding] = self._tokenizer.encode_batch_fast(
            [joined.decode("utf-8", "replace")], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        separator_indices = np.flatnonzero(
            ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        return as_binary(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(words))),
        )


class _WordTokenCache:
    """Direct-mapped cache from words to token ids. Lookups compare the stored word to detect hash collisions."""

    def __init__(self) -> None:
        self._entry_at = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def is_full(self) -> bool:
        return self._words.nbytes + self._ids.nbytes > MEMORY_BYTES

    def ids_of(
        self,
        content: np.ndarray,
        bounds: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        words = as_binary(content, bounds)
        slots = _hash_words(content, bounds)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )
        )
        new_words = words.take(misses).dictionary_encode()
        self._entry_at[slots[misses]] = entries[misses] = (
            len(self._words) + new_words.indices.to_numpy()
        )
        batch_starts = range(0, len(new_words.dictionary), _WORDS_PER_CALL)
        encoded = [
            encode(new_words.dictionary.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        return self._ids.take(entries)


def _hash_words(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first and last eight bytes."""
    windows = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(bounds)
    pad_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    head = windows[bounds[:-1]]
    tail = windows[np.maximum(bounds[:-1], bounds[1:] - 8)]
    hashes = (
        (head << pad_bits >> pad_bits) * GOLDEN_RATIO_64
        + (tail << pad_bits)
        + lengths.view(np.uint64)
    ) * GOLDEN_RATIO_64
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _supports_word_caching(definition: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        step = definition.get(name)
        return step.get(sequence_key, [step]) if step else []

    def all_supported(steps: list[dict], supported: tuple[dict, ...]) -> bool:
        return all(
            any(settings.items() <= step.items() for settings in supported)
            for step in steps
        )

    def is_cache_safe(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not is_context_dependent and not set(token["content"]) & set(
            _WHITESPACE + _PUNCTUATION
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_SPLITTERS)
        and all_supported(pre_tokenizers[1:], _BYTE_MAPPERS)
        and all_supported(get_steps("normalizer", "normalizers"), _WORD_NORMALIZERS)
        and all(map(is_cache_safe, definition.get("added_tokens", [])))
    )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask marking each pair of adjacent UTF-8 bytes that has a word boundary between them."""
    raw_bytes = content.tobytes()

    def is_one_of(characters: str) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(chr(byte) in characters for byte in range(256))),
            bool,
        )

    # Two-byte characters with lead byte 0xC3 are accented letters, except for the multiplication and division signs.
    is_accented = np.zeros(len(content), bool)
    is_accented[1:] = (content[:-1] == 0xC3) & (content[1:] & 0xDF != 0x97)
    is_letter = is_one_of(string.ascii_letters) | is_accented
    is_visible = is_letter | is_one_of(string.digits + string.punctuation)
    return (
        is_visible[:-1] & is_one_of(_WHITESPACE)[1:]
        | is_letter[:-1] & is_one_of(_PUNCTUATION)[1:]
    )
