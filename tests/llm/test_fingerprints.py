"""Tests for Merkle tree fingerprints: reference hashes, text similarity and paragraph diffs."""

import hashlib
import itertools
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import (
    PYTHON_OPERATORS,
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tripmart.llm.fingerprints import (
    fingerprint_documents,
    weighted_jaccard_similarity,
    diff_paragraphs,
    merkle_tree,
)

LINES = [f"line {i}" for i in range(200)]


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    paragraphs = (text or "").split("\n")
    leaves = [hash_node("paragraph", paragraph) for paragraph in paragraphs]
    boundary_hashes = [xxhash.xxh64_intdigest(leaf.encode(), 42) for leaf in leaves]
    section_ends = {
        i + 1
        for i, paragraph in enumerate(paragraphs)
        if not paragraph or boundary_hashes[i] % 8 == 0
    }
    section_spans = itertools.pairwise(sorted({0, len(leaves), *section_ends}))
    return hash_node(
        "root",
        "".join(
            hash_node("section", "".join(leaves[start:end]))
            for start, end in section_spans
        ),
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    docs = [
        *make_edge_case_documents(),
        (1, "a\nb"),
        (2, "b\na"),
        (3, "a\nb\n"),
        (4, "a\n\nb"),
        (5, "ab"),
        (6, "\n" * 20_000),
    ]
    result = fingerprint_documents(with_conflicting_columns(create_df(spark, docs)))
    actual = rows(result, "doc_id", "fingerprint", "row")
    assert Counter(actual) == Counter(
        (doc_id, reference_merkle_root(text), "mine") for doc_id, text in docs
    )
    assert len({root for _, root, _ in actual}) == len({text or "" for _, text in docs})
    assert fingerprint_documents(create_df(spark, [])).isEmpty()


def test_jaccard_similarity_is_weighted_by_paragraph_length(spark):
    pairs = [
        (1, "aaa\nb", "aaa\nccccc"),
        (2, "a", "b"),
        (3, None, ""),
        (4, "a\na\nb", "a"),
    ]
    trees = merkle_tree(col("one")), merkle_tree(col("other"))
    similarity_df = create_df(
        spark, pairs, "pair long, one string, other string"
    ).select("pair", weighted_jaccard_similarity(*trees).alias("near"))
    assert dict(rows(similarity_df)) == pytest.approx({1: 4 / 12, 2: 0, 3: 1, 4: 0.5})


def test_diff_locates_edits_without_the_text_column(spark):
    edited = [*LINES[:10], "new", *LINES[10:120], "changed", *LINES[121:199]]
    before = [
        (1, "\n".join(LINES)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (4, "twice"),
        (None, None),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "same"),
        (2, "same"),
        (4, "twice\ntwice"),
        (None, ""),
    ]
    versions = [
        fingerprint_documents(with_conflicting_columns(create_df(spark, docs))).drop(
            "text"
        )
        for docs in (before, after)
    ]
    diff_df = diff_paragraphs(*versions)
    assert rows(diff_df, "doc_id", "change", "paragraph", "n_chars") == [
        (1, "added", 10, 3),
        (1, "added", 121, 7),
        (1, "removed", 120, 8),
        (1, "removed", 199, 8),
        (3, "removed", 0, 4),
        (4, "added", 1, 5),
    ]
    plan = get_physical_plan(diff_df)
    assert plan.count("Exchange") == 1 and not [
        name for name in PYTHON_OPERATORS if name in plan
    ]


def test_insertion_preserves_other_section_hashes(spark):
    docs_df = create_df(spark, [(1, "\n".join(LINES)), (2, "\n".join(["new", *LINES]))])
    before, after = (
        set(hashes)
        for (hashes,) in fingerprint_documents(docs_df)
        .select("tree.sections.hash")
        .collect()
    )
    assert len(before) > 15 and len(before ^ after) <= 2
