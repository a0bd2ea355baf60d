"""Tests for suffix-array deduplication against a brute-force sliding-window baseline."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import parametrize_folders, get_physical_plan, rows
from tests.llm.made_up import (
    create_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tripmart.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from tripmart.llm.queries import repeated_passages
from tripmart.llm.repeats import remove_duplicate_substrings


def brute_force_remove_repeats(docs, min_bytes=50):
    """Yield each document's id, cleaned text, original byte length, removed spans and retained bytes."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen_rank = {}
    for rank, raw in sorted(ranked):
        for start in range(len(raw) - min_bytes + 1):
            first_seen_rank.setdefault(raw[start : start + min_bytes], rank)
    for (doc_id, text), (rank, raw) in zip(docs, ranked):
        duplicate_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - min_bytes + 1):
            if first_seen_rank[raw[start : start + min_bytes]] < rank:
                duplicate_mask[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_parts = [
            raw[start:end]
            for start, end in itertools.pairwise([0, *boundaries, len(raw)])
        ][::2]
        cleaned = text and "".join(part.decode(errors="ignore") for part in kept_parts)
        yield doc_id, cleaned, len(raw), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), b"".join(kept_parts)


def collect_results(df):
    results = df.select("doc_id", "text", "n_bytes", "removed", "kept_bytes").collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.kept_bytes) for row in results
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, repeats, limit):
    text = np.array(values * repeats + values[:2], np.uint8)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [
        np.resize(np.roll(text, -start), limit).tobytes() for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)),
    ]
    assert compute_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_handles_edge_case_documents_and_boundary_lengths(spark):
    passage = generate_text(90, 40)
    boundary_docs = [
        (1000, f"A{passage}"),
        (1001, f"B{passage[:49]}B"),
        (1002, f"C{passage[:50]}C"),
        (1003, passage[60:110] + passage[5:55]),
        (1004, passage[:25]),
        (1005, passage[25:50]),
        (1006, f"é{generate_text(91, 20)}é"),
        (1007, f"©{generate_text(91, 20)}è"),
        (1008, generate_text(92, 20) * 3),
        (1009, "b" + "a" * 70),
        (None, passage),
    ]
    docs = [
        *make_edge_case_documents(),
        *boundary_docs,
        (1010, generate_text(0, 30_000)[-40_000:]),
    ]
    input_df = with_conflicting_columns(create_df(spark, docs))
    result = remove_duplicate_substrings(input_df, block_bytes=50_000)
    assert collect_results(result) == Counter(brute_force_remove_repeats(docs))
    assert sorted(result.columns) == sorted(input_df.columns)
    assert set(rows(result, "block", "others", "`a.b`")) == {("mine",) * 3}


@pytest.mark.parametrize("size", [1, 11, 50])
def test_passage_shared_by_all_documents_is_deduplicated_across_shards(spark, size):
    rng = random.Random(size)
    passage = generate_text(93, 25)
    texts = [
        generate_text(seed, 6)
        + passage[rng.randrange(9) :]
        + generate_text(1000 + seed, 6)
        for seed in range(400)
    ]
    docs = [(rng.randrange(500), text) for text in texts]
    assert collect_results(
        remove_duplicate_substrings(create_df(spark, docs), size, block_bytes=16_000)
    ) == Counter(brute_force_remove_repeats(docs, size))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_df(spark, [])).isEmpty()


@parametrize_folders("sf0.001")
def test_query_matches_brute_force_and_shuffles_texts_once(spark, folder):
    result = repeated_passages(spark, folder)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, _, size, spans, kept_bytes in brute_force_remove_repeats(
            read_table_rows(folder, "documents", "doc_id", "text")
        )
    ]
    assert sorted(row[:5] for row in result.collect()) == sorted(expected)
    assert get_physical_plan(result).count("ReusedExchange") == 2
