"""Token files store exactly the reference tokenizer's IDs, in order, with a compact index."""

import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import parametrize_folders, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tripmart.llm import tokenizing
from tripmart.llm.elias_fano import EliasFano
from tripmart.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, stored_token_ids
from tripmart.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tripmart.llm.tokenizing import TextEncoder, resolve_tokenizer_path


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])][
        : len(texts)
    ]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    encoder = TextEncoder(resolve_tokenizer_path(vocabulary))
    reference_encode = make_reference_encoder(resolve_tokenizer_path(vocabulary))
    assert encoder.works_by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == [
        reference_encode(text) for text in EDGE_CASE_TEXTS
    ]

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text("ast'.,!1 \n\t ́é×Σ|<\x00\x01") | st.text(), max_size=4))
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()


def test_word_cache_collisions_and_evictions_do_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 5000)
    monkeypatch.setattr(tokenizing, "_WORDS_PER_LOOKUP", 100)
    encoder = TextEncoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    reference_encode = make_reference_encoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    for _, text in make_edge_case_documents():
        assert encode_texts(encoder, [text]) == [reference_encode(text)]


def test_falls_back_to_full_text_encoding_when_tokenizer_may_merge_words(tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    encoder = TextEncoder(str(path))
    assert not encoder.works_by_word
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == list(
        map(make_reference_encoder(str(path)), EDGE_CASE_TEXTS)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 40), max_size=700))
def test_elias_fano_round_trips(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(sorted(values), np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )


def test_elias_fano_uses_near_optimal_space_and_rejects_invalid_input():
    values = np.cumsum(np.random.default_rng(0).pareto(1.5, 50_000) * 400).astype(
        np.uint64
    )
    encoded = EliasFano.encode(values)
    assert np.array_equal(encoded.select(np.arange(len(values))), values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.3
    )
    with pytest.raises(IndexError):
        encoded.select([len(values)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    docs = make_edge_case_documents()
    output_dir = tmp_path / "a folder"
    reference_encode = make_reference_encoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    write_token_files(
        with_conflicting_columns(create_df(spark, docs)),
        str(output_dir),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        2,
        60_000,
    )
    (output_dir / "tokens-000001-of-a-lost-task.bin").write_bytes(b"half a file")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ids = [tuple(np.frombuffer(row.ids, "<u4")) for row in stored_rows]
    assert Counter(zip((row.doc_id for row in stored_rows), ids)) == Counter(
        (doc_id, tuple(reference_encode(text))) for doc_id, text in docs
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(token_ids) for token_ids in ids]
    ).tolist()

    manifest = read_manifest(spark, str(output_dir)).collect()
    assert len(manifest) > 2
    for entry in manifest:
        with pa.OSFile(str(output_dir / entry.file)) as stream:
            assert (
                tuple(TokenFile(stream)[entry.n_docs - 1])
                == ids[entry.docs_before + entry.n_docs - 1]
            )
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(b"half a file"))


def test_preserves_ids_wider_than_16_bits(spark, tmp_path):
    write_token_files(
        create_df(spark, [(1, None)]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        70_000,
    )
    assert rows(read_token_files(spark, str(tmp_path))) == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ]


def test_empty_table_produces_no_documents(spark, tmp_path):
    write_token_files(
        create_df(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_VOCABULARY), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


@parametrize_folders("sf0.001")
def test_stored_token_ids_query_returns_offsets_and_checksums(spark, folder):
    reference_encode = make_reference_encoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    expected = []
    offset = 0
    for doc_id, text in sorted(read_table_rows(folder, "documents", "doc_id", "text")):
        ids = reference_encode(text)
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert rows(stored_token_ids(spark, folder)) == expected
