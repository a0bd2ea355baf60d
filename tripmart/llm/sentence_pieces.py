"""Encode text as SentencePiece ids with seeded BPE-dropout, and decode it losslessly."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    as_lists,
    to_code_points,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)
from tripmart.llm.merge_dropout import ABSORBED, NO_PIECE, BpeMerger, MergeTable
from tripmart.llm.workers import Arrays, add_columns

# The symbol SentencePiece uses to represent a space within a piece.
SPACE_MARK = "▁"

# Detects unsupported models: those that normalize text or don't merge by score encode this differently from BpeMerger.
_PROBE_TEXT = " Unbelievably,  the ﬁrst 12 naïve\ttokenizers\nreinterpreted it… "

# Approximate number of characters passed to BpeMerger per chunk.
_STRETCH = 1 << 19


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add or replace `ids` by tokenizing the full `text` with a byte-fallback BPE model.

    Each candidate merge is skipped with probability `dropout`, based on a hash of `seed`, `doc_id`, its
    position and its piece. Reruns and task retries are therefore deterministic; change the seed to get a new
    segmentation for each epoch. Without dropout the ids match the model's, except that a literal '▁' is
    encoded as bytes so that it doesn't decode to a space.

    Null text returns null, and empty text returns no ids. Rows with the same `doc_id`, including null, share
    the same dropout decisions. No shuffle is required, and all rows and other columns are preserved.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(model_path))

    def encode(texts: pa.Array, keys: pa.Array) -> Arrays:
        ids = as_lists(
            *codec.value.encode(to_python_strings(texts), keys.to_numpy(), dropout)
        )
        return {"ids": pc.if_else(texts.is_valid(), ids, None)}

    return add_columns(
        docs, encode, "ids array<int>", "text", xxhash64(lit(seed), "doc_id")
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` by decoding `ids`. Output from `encode_pieces` round-trips exactly.

    Null input returns null. Control ids, such as end-of-sequence, are skipped. Null or unknown ids
    and invalid UTF-8 bytes decode to the Unicode replacement character.
    """
    codec = df.sparkSession.sparkContext.broadcast(PieceCodec(model_path))

    def decode(ids: pa.Array) -> Arrays:
        return {
            "decoded": pc.if_else(
                ids.is_valid(), pa.array(codec.value.decode(ids), pa.string()), None
            )
        }

    return add_columns(df, decode, "decoded string", col("ids").cast("array<int>"))


class PieceCodec:
    """Encoder and decoder backed by vocabulary lookup tables, which take a few megabytes regardless of corpus size."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._unknown_id = model.unk_id()
        ids = range(model.get_piece_size())
        special_pieces = {id_: b"" for id_ in ids if model.is_control(id_)} | {
            self._unknown_id: "�".encode()
        }
        special_pieces |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self._byte_ids.tolist())
        }
        pieces = [model.id_to_piece(id_).replace(SPACE_MARK, " ") for id_ in ids]
        piece_to_id = {pieces[id_]: id_ for id_ in ids if id_ not in special_pieces}
        self._spellings = pa.array(
            [special_pieces.get(id_, pieces[id_].encode()) for id_ in ids],
            pa.large_binary(),
        )
        self._merges = MergeTable(
            piece_to_id, np.array([model.get_score(id_) for id_ in ids])
        )
        self._character_ids = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
        for piece in (piece for piece in piece_to_id if len(piece) == 1):
            self._character_ids[ord(piece)] = piece_to_id[piece]
        if self._unknown_id in self._byte_ids or list(
            self.encode([_PROBE_TEXT], np.zeros(1), 0)[0]
        ) != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_path} is no BPE model with byte fallback that leaves text as it is"
            )

    def encode(
        self, texts: list[str], text_keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. As in SentencePiece, non-empty text gets a leading space."""
        code_points, offsets = to_code_points(
            [f" {text}" if text else "" for text in texts]
        )
        base_keys = text_keys.astype(np.uint64) - offsets[:-1].astype(np.uint64)
        symbols, end = self._character_ids[code_points], 0
        while (start := end) < len(symbols):
            end = self._merges.next_break(symbols, start + _STRETCH)
            chunk_offsets = offsets.clip(start, end)
            keys = (
                np.repeat(base_keys, np.diff(chunk_offsets))
                + np.arange(start, end, dtype=np.uint64)
            ) * GOLDEN_RATIO_64
            BpeMerger(self._merges, symbols[start:end], keys, dropout).work_off(
                chunk_offsets - start
            )

        positions = np.flatnonzero(symbols != ABSORBED)
        symbols = symbols[positions]
        unknown_chars = code_points[positions[symbols == NO_PIECE]]
        id_counts = np.ones(len(symbols), np.int64)
        id_counts[symbols == NO_PIECE] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(symbols, id_counts)
        ids[ids == NO_PIECE] = self._byte_ids[
            np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return ids, lengths_to_offsets(id_counts)[np.searchsorted(positions, offsets)]

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        content, piece_offsets = flatten_bytes(self._spellings.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.removeprefix(" ")
            for text in to_python_strings(as_binary(content, offsets))
        ]
