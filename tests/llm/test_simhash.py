"""SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.comparing import parametrize_folders, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tripmart.llm import simhash
from tripmart.llm.components import with_component_minimum
from tripmart.llm.queries import simhash_groups
from tripmart.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(adjacency):
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels,
        next_labels := np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        ),
    ):
        labels = next_labels
    return labels


def hamming_adjacency_matrix(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def brute_force_groups(docs):
    docs = sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0))
    fingerprints = [reference_simhash(text) for _, text in docs]
    return [
        (doc[0], fingerprint, docs[label][0])
        for doc, fingerprint, label in zip(
            docs,
            fingerprints,
            reference_component_labels(hamming_adjacency_matrix(fingerprints, 4)),
        )
    ]


def make_documents_with_duplicates():
    words = generate_text(77, 600).split(" ")
    near_duplicates = [
        (1000 + index, " ".join([*words[:index], "CHANGED", *words[index + 1 :]]))
        for index in range(0, 300, 10)
    ]
    duplicates = [(2000 + index, generate_text(5, 48).upper()) for index in range(40)]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        *duplicates,
        (None, generate_text(6, 57)),
    ]


@pytest.mark.parametrize("stretch", [1, 5, 200])
def test_fingerprints_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "_STRETCH", stretch)
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        "a\vb\fC\r",
        "one two three four   \n",
        "a b c d e",
        generate_text(3, 300),
    ]:
        assert simhash.simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_edge_case_document_groups_match_brute_force(spark):
    docs = make_documents_with_duplicates()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, docs))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(brute_force_groups(docs))


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    docs = make_documents_with_duplicates()
    input_df = with_conflicting_columns(create_df(spark, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = {
        (doc_id, fingerprint, "mine")
        for doc_id, fingerprint, group_id in brute_force_groups(docs)
        if doc_id == group_id
    }
    assert Counter(
        (row.doc_id, reference_simhash(row.text), row.row)
        for row in deduplicated_df.collect()
    ) == Counter(expected)


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (7, 5), (1, 3)])
def test_hamming_edges_preserve_connectivity_in_skewed_buckets_and_at_max_distance(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(300):
        fingerprint = rng.getrandbits(64) if rng.random() < 0.7 else rng.getrandbits(20)
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    nodes = np.array(list(fingerprints), np.uint64).astype(np.int64).tolist()
    edges_df = find_hamming_edges(
        create_df(spark, [(node,) for node in nodes], "node long"),
        distance,
        segments,
        cell_rows=8,
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for source, target in edges_df.collect():
        adjacency[nodes.index(source), nodes.index(target)] = True
    assert np.array_equal(
        reference_component_labels(adjacency | adjacency.T),
        reference_component_labels(
            hamming_adjacency_matrix(list(fingerprints), distance)
        ),
    )


def test_contracts_chain_and_star_graphs_exceeding_edges_per_task(spark):
    edges = [(node, node + 1) for node in range(199)] + [
        (500, node) for node in range(200, 400)
    ]
    nodes_df = create_df(spark, [(node,) for node in [*range(401), 500]], "node long")
    actual_df = with_component_minimum(
        nodes_df,
        create_df(spark, edges, "source long, target long"),
        "node",
        edges_per_task=60,
    )
    expected = [(node, node // 200 * 200) for node in range(401)] + [(500, 200)]
    assert rows(actual_df, "node", "minimum") == expected


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).isEmpty()


@parametrize_folders("sf0.001")
def test_simhash_groups_query_matches_brute_force(spark, folder):
    expected = brute_force_groups(
        read_table_rows(folder, "documents", "doc_id", "text")
    )
    assert rows(simhash_groups(spark, folder)) == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
