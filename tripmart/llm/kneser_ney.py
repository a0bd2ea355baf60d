"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998), stored in sorted hash arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from tripmart.llm.arrays import GOLDEN_RATIO_64, to_code_points, lengths_to_offsets

# Unigrams back off to a uniform distribution over an alphabet of this size, so no character has zero probability.
ALPHABET_SIZE = 4096

_SPACE = ord(" ")

# Texts are scored in chunks of this many characters.
_STRETCH = 1 << 21


class NgramLevel(NamedTuple):
    """The distinct n-grams of one length, as sorted hashes.

    `gram_of` maps each (n+1)-gram, or each text position at the highest order, to an index in `grams`.
    `context_of` maps each n-gram to an index in the distinct `contexts`.
    """

    grams: np.ndarray
    gram_of: np.ndarray
    contexts: np.ndarray
    context_of: np.ndarray


@dataclass(frozen=True)
class Ngrams:
    """The n-grams ending at each character of a batch of texts, from length 1 up to the model order.

    Letters are lowercased, and each run of characters other than letters and marks collapses to one
    space. Every text ends with a space, so none is empty.
    """

    levels: list[NgramLevel]

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> Ngrams:
        return cls.of_folded(*_normalize_texts(texts), order)

    @classmethod
    def of_folded(
        cls, characters: np.ndarray, offsets: np.ndarray, order: int
    ) -> Ngrams:
        # Left-pad each text with spaces so its first characters have a context.
        padded = np.insert(characters, np.repeat(offsets[:-1], order - 1), _SPACE)
        starts = np.arange(len(characters)) + np.repeat(
            np.arange(len(offsets) - 1) * (order - 1), np.diff(offsets)
        )
        levels = []
        for length in range(order, 0, -1):
            context_hashes = np.full(len(starts), length, np.uint64)
            for position in range(order - length, order - 1):
                context_hashes *= GOLDEN_RATIO_64
                context_hashes += padded[position:][starts]
            gram_indices, grams = pd.factorize(
                context_hashes * GOLDEN_RATIO_64 + padded[order - 1 :][starts],
                sort=True,
                size_hint=1 << 16,
            )
            representatives = np.empty(len(grams), np.int64)
            representatives[gram_indices] = np.arange(len(starts))
            context_indices, contexts = pd.factorize(
                context_hashes[representatives], sort=True
            )
            levels.insert(0, NgramLevel(grams, gram_indices, contexts, context_indices))
            starts = starts[representatives]
        return cls(levels)


class CharacterModel(NamedTuple):
    """An interpolated Kneser-Ney character model.

    P(character | context) = discounted probability + backoff weight x P(character | shorter context).

    `grams` and `contexts` are sorted hashes of all lengths. `shares` holds each n-gram's discounted
    probability (0 if unseen), and `reserves` holds each context's backoff weight (1 if unseen).
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    reserves: np.ndarray

    @classmethod
    def fit(cls, ngrams: Ngrams) -> CharacterModel:
        """Fit a model using raw counts for the highest order and continuation counts for lower orders."""
        discounted_probs, backoff_weights = [], []
        for level in ngrams.levels:
            counts = np.bincount(level.gram_of)
            n_singletons = max(1, np.sum(counts == 1))
            n_doubletons = max(1, np.sum(counts == 2))
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            context_totals = np.bincount(level.context_of, counts)
            discounted_probs.append(
                (counts - discount) / context_totals[level.context_of]
            )
            backoff_weights.append(
                discount * np.bincount(level.context_of) / context_totals
            )
        grams, _, contexts, _ = zip(*ngrams.levels)
        return cls(
            *_build_sorted_table(grams, discounted_probs),
            *_build_sorted_table(contexts, backoff_weights),
        )

    def probabilities(self, ngrams: Ngrams) -> np.ndarray:
        """Return the conditional probability of the last character of each distinct highest-order n-gram."""
        lower_order_prob = 1 / ALPHABET_SIZE
        for level in ngrams.levels:
            backoff_weight = _look_up(
                self.contexts, self.reserves, level.contexts, missing=1.0
            )[level.context_of]
            probability = (
                _look_up(self.grams, self.shares, level.grams, missing=0.0)
                + backoff_weight * lower_order_prob
            )
            if level is not ngrams.levels[-1]:
                lower_order_prob = probability[level.gram_of]
        return probability

    def bits(self, ngrams: Ngrams) -> np.ndarray:
        """Return the surprisal of each character, in bits."""
        return (-np.log2(self.probabilities(ngrams)))[ngrams.levels[-1].gram_of]


def compute_cross_entropies(
    texts: Sequence[str], models: Sequence[CharacterModel], order: int
) -> np.ndarray:
    """Compute the cross-entropy of each full text under each model, in bits per character.

    Only one chunk's n-grams are held in memory at a time.
    """
    characters, offsets = _normalize_texts(texts)
    total_bits = np.zeros((len(texts), len(models)))
    for chunk_start in range(0, len(characters), _STRETCH):
        # Characters before `chunk_start` only provide context and are not counted.
        context_start = max(0, chunk_start - order + 1)
        chunk_end = min(chunk_start + _STRETCH, len(characters))
        ngrams = Ngrams.of_folded(
            characters[context_start:chunk_end],
            np.unique(offsets.clip(context_start, chunk_end)) - context_start,
            order,
        )
        chunk_offsets = offsets.clip(chunk_start, chunk_end)
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        for model_index, model in enumerate(models):
            total_bits[text_indices, model_index] += np.add.reduceat(
                model.bits(ngrams), chunk_offsets[text_indices] - context_start
            )
    return total_bits / np.diff(offsets)[:, None]


def _build_sorted_table(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(np.concatenate(keys))
    return np.concatenate(keys)[order], np.concatenate(values)[order].astype(np.float32)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], np.float64(missing))


def _normalize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = to_code_points([f"{text} " for text in texts])
    characters = _build_normalization_table()[code_points]
    keep_mask = characters != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    keep_mask[offsets[:-1][lengths == 0]] = True
    return characters[keep_mask], lengths_to_offsets(np.maximum(lengths, 1))


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return to_code_points(
        [
            "".join(
                c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
                for c in characters
            )
        ]
    )[0]
