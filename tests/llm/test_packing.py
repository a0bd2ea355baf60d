"""Tests that sequence packing preserves all tokens, fills context windows and balances training steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import parametrize_folders, rows
from tests.llm.made_up import (
    create_df,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_token_files import make_reference_encoder
from tripmart.llm.packing import Piece, balance_steps, pack_tiers, pack_documents
from tripmart.llm.queries import WORD_VOCABULARY, packed_sequences
from tripmart.llm.tokenizing import resolve_tokenizer_path


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def check_contiguous_length(pieces, offset_column):
    assert [piece[offset_column] for piece in pieces] == [
        0,
        *np.cumsum([piece.length for piece in pieces]),
    ][:-1]
    return sum(piece.length for piece in pieces)


def test_assigns_documents_to_tiers_and_fills_gaps_from_smaller_tiers():
    windows = pack_tiers([19, 13, 7, 4, 4, 4, 4, 4], tiers=[4, 8, 16], step_tokens=16)
    assert windows[16] == [[Piece(16, 0, 0)], [Piece(13, 1, 0), Piece(3, 0, 16)]]
    assert windows[8] == [
        [Piece(7, 2, 0), Piece(1, 3, 0)],
        [Piece(4, 7, 0), Piece(4, 6, 0)],
    ]
    assert windows[4] == [[Piece(4, 5, 0)], [Piece(4, 4, 0)], [Piece(3, 3, 1)]]


def test_steps_are_full_and_attention_cost_is_balanced():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) + 1 for _ in range(4000)]
    steps = list(
        balance_steps(pack_tiers(lengths, [512, 1024, 2048, 4096], 32_768), 32_768)
    )
    tokens_per_step = [
        sum(piece.length for window in windows for piece in window)
        for _, windows in steps
    ]
    assert set(tokens_per_step[:-1]) == {32_768} and sum(tokens_per_step) == sum(
        lengths
    )
    costs = [
        [sum(piece.length**2 for piece in window) for window in windows]
        for _, windows in steps
    ]
    assert sum(map(sum, costs)) > 0.97 * sum(max(step) * len(step) for step in costs)
    piece_counts = Counter(
        piece.row for _, windows in steps for window in windows for piece in window
    )
    assert (
        np.mean(
            [
                piece_counts[row] == 1
                for row, length in enumerate(lengths)
                if length <= 4096
            ]
        )
        > 0.9
    )


def test_packing_edge_case_documents_is_lossless_and_independent_of_partitioning(spark):
    docs = make_edge_case_documents()
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    settings = {
        "end_id": 2,
        "tiers": (32, 128, 512),
        "step_tokens": 1024,
        "block_bytes": 100_000,
    }
    packed_df = pack_documents(
        with_conflicting_columns(create_df(spark, docs)), tokenizer_path, **settings
    )
    pieces = packed_df.collect()
    encode = make_reference_encoder(tokenizer_path)

    tokens = Counter(
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4"), p.start)
    )
    assert tokens == Counter(
        (doc_id, *token) for doc_id, text in docs for token in enumerate(encode(text))
    )
    padding = [
        sequence[0].tier - check_contiguous_length(sequence, "offset")
        for sequence in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert min(padding) == 0 and np.count_nonzero(padding) <= 3
    assert all(
        len({piece.tier for piece in step}) == 1
        for step in group_pieces(pieces, "step_id", "offset").values()
    )
    assert rows(
        pack_documents(
            create_df(spark, docs[::-1]).repartition(3), tokenizer_path, **settings
        )
    ) == rows(packed_df)


def test_empty_input_returns_no_pieces_and_invalid_tiers_raise(spark):
    assert pack_documents(
        create_df(spark, []), resolve_tokenizer_path(WORD_VOCABULARY), 2
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(
            create_df(spark, []),
            resolve_tokenizer_path(WORD_VOCABULARY),
            2,
            tiers=(3000,),
        )


@parametrize_folders("sf0.001")
def test_query_covers_each_document_with_minimal_padding(spark, folder):
    pieces = packed_sequences(spark, folder).collect()
    encode = make_reference_encoder(resolve_tokenizer_path(WORD_VOCABULARY))
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_table_rows(folder, "documents", "doc_id", "text"):
        ids, doc_pieces = np.array(encode(text), "<u4"), by_document[doc_id]
        assert (
            {piece.doc_tokens for piece in doc_pieces}
            == {check_contiguous_length(doc_pieces, "start")}
            == {len(ids)}
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    lengths = [
        check_contiguous_length(sequence, "offset")
        for sequence in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert (
        sum(length not in (512, 1024, 2048, 4096) for length in lengths) <= 1
        and max(lengths) == 4096
    )
