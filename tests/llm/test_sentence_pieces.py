"""BPE-dropout matches a reference implementation, matches SentencePiece without dropout, and is lossless."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import parametrize_folders, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tripmart.llm import merge_dropout, sentence_pieces
from tripmart.llm.arrays import GOLDEN_RATIO_64, as_lists, splitmix64
from tripmart.llm.queries import PIECE_MODEL, dropout_segmentations
from tripmart.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tripmart.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def encode_texts(codec, texts, dropout, key=0):
    return as_lists(*codec.encode(texts, np.full(len(texts), key), dropout))


def reference_encode(processor, text, dropout, key):
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while True:
        neighbours = enumerate(zip(symbols, symbols[1:]))
        pairs = [
            (index, offset, processor.piece_to_id(left + right))
            for index, ((offset, left), (_, right)) in neighbours
        ]
        if not (
            candidates := [
                pair for pair in pairs if pair[2] and pair[1:] not in dropped_merges
            ]
        ):
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        index, offset, piece_id = max(
            candidates, key=lambda pair: processor.get_score(pair[2])
        )
        if (
            splitmix64(
                np.array([key + offset], np.uint64) * GOLDEN_RATIO_64
                + np.uint64(piece_id)
            )[0]
            >> 32
            < dropout * 2**32
        ):
            dropped_merges.add((offset, piece_id))
        else:
            symbols[index : index + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_ids_match_sentencepiece_without_dropout(codec, library):
    texts = [text.replace("▁", "") for text in EDGE_CASE_TEXTS[1:]]
    assert encode_texts(codec, texts, 0).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("widths", [merge_dropout._WIDTHS, (1,)])
@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_matrix_and_heap_implementations_match_reference(
    codec, library, monkeypatch, widths, dropout
):
    monkeypatch.setattr(merge_dropout, "_WIDTHS", widths)
    texts = [
        "internationalization  of unbelievable things",
        "the" * 40,
        "=" * 70,
        generate_text(1, 25).replace("\n", " "),
    ]
    expected = [reference_encode(library, text, dropout, 7) for text in texts]
    assert encode_texts(codec, texts, dropout, 7).to_pylist() == expected


@pytest.mark.parametrize("stretch", [1, 50])
def test_ids_are_independent_of_chunk_size(codec, monkeypatch, stretch):
    texts = [*EDGE_CASE_TEXTS[1:-1], "=" * 9000, "", generate_text(2, 80)]
    expected = encode_texts(codec, texts, 0.1, 7)
    monkeypatch.setattr(sentence_pieces, "_STRETCH", stretch)
    assert encode_texts(codec, texts, 0.1, 7).equals(expected)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text("the ▁\n"), max_size=4), dropout=st.floats(0, 1)
)
def test_arbitrary_text_round_trips(codec, texts, dropout):
    assert codec.decode(encode_texts(codec, texts, dropout)) == texts


def test_edge_case_documents_round_trip_and_ids_are_deterministic_per_seed(spark):
    docs = make_edge_case_documents()
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        with_conflicting_columns(create_df(spark, docs)), model_path
    )
    assert Counter(
        rows(decode_pieces(encoded_df, model_path), "doc_id", "decoded")
    ) == Counter(docs)
    baseline_rows = rows(encoded_df, "doc_id", "text", "ids")
    assert baseline_rows == rows(
        encode_pieces(create_df(spark, docs[::-1]).repartition(3), model_path)
    )
    reseeded_rows = rows(encode_pieces(create_df(spark, docs), model_path, seed=1))
    assert all(
        baseline != reseeded
        for baseline, reseeded in zip(baseline_rows, reseeded_rows)
        if len(baseline[1] or "") > 300
    )
    assert {
        (text, ids and len(ids)) for _, text, ids in baseline_rows if text is None
    } == {(None, None)}


def test_decodes_special_and_invalid_ids(spark, library):
    id_rows = [
        ([1, library.piece_to_id("▁a"), 2],),
        ([None, -1, 10**6, library.piece_to_id("<0xFF>")],),
        ([],),
        (None,),
    ]
    decoded_df = decode_pieces(
        create_df(spark, id_rows, "ids array<long>"),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    assert rows(decoded_df, "decoded") == [(None,), ("",), ("a",), ("����",)]
    assert encode_pieces(
        create_df(spark, []), resolve_tokenizer_path(PIECE_MODEL)
    ).isEmpty()


@parametrize_folders("sf0.001")
def test_sentencepiece_decodes_dropout_segmentations(spark, library, folder):
    texts = dict(read_table_rows(folder, "documents", "doc_id", "text"))
    actual = dropout_segmentations(spark, folder).collect()
    assert {
        row.doc_id: library.decode(row.ids) for row in actual if row.lossless
    } == texts
    assert (
        1.03
        < sum(row.n_pieces for row in actual)
        / sum(map(len, library.encode(list(texts.values()))))
        < 1.4
    )
