"""Hierarchical multi-length sequence packing (based on Yao et al., "Hierarchical Balance Packing", 2025)."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.llm.blocks import BlockPlan, sort_documents
from tripmart.llm.tokenizing import TextEncoder
from tripmart.llm.workers import Arrays, map_groups

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, tier long, step_id long"
)


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` of the document in a block's `row`. Pieces sort by length."""

    length: int
    row: int
    start: int


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    step_tokens: int = 65_536,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the token ids into sequences of several context lengths.

    Each document is assigned to the smallest of the `tiers` it fits in; longer documents are split into
    full windows plus a remainder. Tiers are packed longest first, with unused capacity filled from
    shorter tiers. Within a tier, sequences of similar cost are batched into training steps of `step_tokens`.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its token `ids` (binary, see `TOKEN_ID_DTYPE`), its `offset` within `sequence_id`, and that sequence's
    `tier` and `step_id`. Sequence and step ids are unique but not consecutive.

    Documents are randomly partitioned into blocks of about `block_bytes`, each packed independently.
    This is the only shuffle of the texts, unless a skewed id overflows a block and its rows must be
    disambiguated first. All sequences and steps are exactly full, except for one of each per block.

    A null or empty text produces only `end_id`. Rows with a null or duplicate `doc_id` are packed normally,
    with ties broken by id and text. Other columns are ignored. Empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or step_tokens < 1
        or any(step_tokens % tier for tier in tiers)
    ):
        raise ValueError("tiers must be positive and divide step_tokens")
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def pack_block(block: pa.Table) -> Arrays:
        block = sort_documents(block)
        token_ids, offsets = encoder.value.encode(block["text"], end_id)
        doc_tokens = np.diff(offsets)
        base_id = block["block"][0].as_py() << 32
        steps = balance_steps(
            pack_tiers(doc_tokens.tolist(), tiers, step_tokens), step_tokens
        )
        length, row, start, offset, sequence, step, tier = np.array(
            list(_iter_placements(steps))
        ).T
        return {
            "doc_id": block["doc_id"].take(row),
            "start": start,
            "length": length,
            "ids": [
                token_ids[piece_start : piece_start + count].tobytes()
                for piece_start, count in zip(offsets[row] + start, length)
            ],
            "doc_tokens": doc_tokens[row],
            "sequence_id": base_id + sequence,
            "offset": offset,
            "tier": tier,
            "step_id": base_id + step,
        }

    docs = docs.select(col("doc_id").cast("long"), "text")
    block_plan = BlockPlan.measure(docs, block_bytes)
    docs = block_plan.tell_apart(docs)
    return map_groups(
        docs.select("doc_id", "text", block_plan.of(*docs.columns)),
        "block",
        pack_block,
        _PIECES_SCHEMA,
    )


def pack_tiers(
    doc_tokens: Sequence[int], tiers: Sequence[int], step_tokens: int
) -> dict[int, list[Window]]:
    """Pack documents of the given lengths into windows per tier. `tiers` must be in ascending order.

    Pending pieces are sorted by length, so each tier's pieces are contiguous and follow those of shorter
    tiers. Each tier adds full steps of windows until all of its own pieces are packed.
    """
    max_length = tiers[-1]
    pending = sorted(
        Piece(min(max_length, n_tokens - start), row, start)
        for row, n_tokens in enumerate(doc_tokens)
        for start in range(0, n_tokens, max_length)
    )
    windows_by_tier: dict[int, list[Window]] = {tier: [] for tier in reversed(tiers)}
    for shorter_tier, tier in reversed(list(itertools.pairwise([0, *tiers]))):
        while pending and (
            pending[-1].length > shorter_tier
            or len(windows_by_tier[tier]) * tier % step_tokens
        ):
            windows_by_tier[tier].append(_pack_window(tier, pending))
    return windows_by_tier


def balance_steps(
    windows_by_tier: dict[int, list[Window]], step_tokens: int
) -> Iterator[tuple[int, list[Window]]]:
    """Batch windows of the same tier and similar attention cost into steps, to avoid straggler devices."""
    for tier, windows in windows_by_tier.items():
        sorted_windows = sorted(
            windows,
            key=lambda window: sum(piece.length**2 for piece in window),
            reverse=True,
        )
        sorted_windows.sort(
            key=lambda window: sum(piece.length for piece in window) < tier
        )
        for start in range(0, len(sorted_windows), step_tokens // tier):
            yield tier, sorted_windows[start : start + step_tokens // tier]


def _pack_window(capacity: int, pending: list[Piece]) -> Window:
    """Greedily fill a window with the longest pending pieces that fit, splitting the shortest if none does."""
    window = []
    while capacity and pending:
        if n_fitting := bisect.bisect_left(pending, (capacity + 1,)):
            window.append(pending.pop(n_fitting - 1))
        else:
            length, row, start = pending[0]
            window.append(Piece(capacity, row, start))
            pending[0] = Piece(length - capacity, row, start + capacity)
        capacity -= window[-1].length
    return window


def _iter_placements(
    steps: Iterator[tuple[int, list[Window]]],
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's fields followed by its offset, sequence number, step number and tier."""
    sequence_counter = itertools.count()
    for step, (tier, windows) in enumerate(steps):
        for window, sequence in zip(windows, sequence_counter):
            offset = 0
            for piece in window:
                yield *piece, offset, sequence, step, tier
                offset += piece.length
