"""Merkle tree document fingerprints, using only built-in DataFrame functions.

Each paragraph (one line of text) is a leaf. Consecutive paragraphs form sections, and the section
hashes form the root. Equal roots mean equal texts; when roots differ, only the differing subtrees
need to be traversed to find the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tripmart.llm.expressions import bind_once, split_array, total

HASH_DIGITS = 64


def merkle_tree(text: Column, section_paragraphs: int = 8) -> Column:
    """Build the Merkle tree of `text` as a struct of `root` and `sections`.

    Each section has a `hash`, the index of its `first` paragraph and its `paragraphs`. Each paragraph has
    a `hash` and `n_chars`. A section ends at a blank line or at a content-defined boundary, which occurs
    about every `section_paragraphs` paragraphs. These boundaries depend on the paragraph hash, so an
    insertion does not shift the boundaries of other sections.
    Hashes are hex-encoded SHA-256. Null is treated as empty text, which has one empty paragraph.
    """

    def build_leaf(paragraph: Column) -> Column:
        return struct(
            _hash("paragraph", paragraph).alias("hash"),
            length(paragraph).alias("n_chars"),
        )

    def is_section_end(paragraph: Column, _: Column) -> Column:
        return (paragraph["n_chars"] == 0) | (
            xxhash64(paragraph["hash"]) % section_paragraphs == 0
        )

    def build_section(segment: Column) -> Column:
        digest = _hash("section", array_join(segment["items"]["hash"], ""))
        return struct(
            digest.alias("hash"),
            segment["first"].alias("first"),
            segment["items"].alias("paragraphs"),
        )

    def build_tree(sections: Column) -> Column:
        return struct(
            _hash("root", array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return bind_once(
        transform(split_array(leaves, is_section_end), build_section), build_tree
    )


def fingerprint_documents(docs: DataFrame, section_paragraphs: int = 8) -> DataFrame:
    """Add or replace `tree` (the `merkle_tree` of the full `text`) and `fingerprint` (its root hash).

    Does not shuffle. All rows, including duplicates, and all other columns are preserved.
    Empty input returns no rows.
    """
    with_tree = docs.withColumn("tree", merkle_tree(col("text"), section_paragraphs))
    return with_tree.withColumn("fingerprint", col("tree.root"))


def weighted_jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the length-weighted Jaccard similarity (0 to 1) of two trees' distinct paragraphs.

    A paragraph's weight is its character count including the newline. Identical texts score 1.
    """

    def get_leaf_keys(tree: Column) -> Column:
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return transform(
            paragraphs,
            lambda leaf: concat(leaf["hash"], (leaf["n_chars"] + 1).cast("string")),
        )

    def sum_weights(keys: Column) -> Column:
        return total(
            transform(keys, lambda key: substr(key, lit(HASH_DIGITS + 1)).cast("long"))
        )

    # Use string keys: Spark intersects string arrays by hashing, but compares struct arrays pairwise.
    def compute_jaccard(pair: Column) -> Column:
        return sum_weights(array_intersect(pair[0], pair[1])) / sum_weights(
            array_union(pair[0], pair[1])
        )

    return when(left["root"] == right["root"], 1.0).otherwise(
        bind_once(array(get_leaf_keys(left), get_leaf_keys(right)), compute_jaccard)
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two fingerprinted corpus versions, without needing the text.

    Each row has `doc_id`, `change` ('removed' or 'added'), `n_chars`, and the zero-based `section` and
    `paragraph` indices in the version that contains it. Paragraphs that only moved are not reported.
    Among duplicate paragraphs, the last occurrences are treated as unmatched. A document missing from
    one version is reported in full. Rows that share an id, including null, are compared as one group.
    """
    versions = [
        version.select("doc_id", "tree.*", lit(change).alias("change"))
        for change, version in (("removed", before), ("added", after))
    ]
    roots = _find_unmatched_nodes(
        versions[0].union(versions[1]).repartition("doc_id"), "root", order="root"
    )
    sections = roots.select(
        "doc_id", "change", posexplode("sections").alias("section", "branch")
    )
    sections = _find_unmatched_nodes(
        sections.select("doc_id", "change", "section", "branch.*"),
        "hash",
        order="section",
    )
    leaves = sections.select(
        "doc_id",
        "change",
        "section",
        "first",
        posexplode("paragraphs").alias("place", "leaf"),
    )
    leaves = leaves.select(
        "doc_id", "change", "section", expr("first + place AS paragraph"), "leaf.*"
    )
    return _find_unmatched_nodes(leaves, "hash", order="paragraph").drop("hash")


def _find_unmatched_nodes(nodes: DataFrame, hash_col: str, order: str) -> DataFrame:
    """Return the nodes of one tree level that remain after matching hashes one-to-one across the two versions."""
    hash_window = Window.partitionBy("doc_id", hash_col)
    version_window = Window.partitionBy("doc_id", hash_col, "change")
    other_version_count = count("*").over(hash_window) - count("*").over(version_window)
    is_unmatched = (
        row_number().over(version_window.orderBy(order)) > other_version_count
    )
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")


def _hash(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its tree level (domain separation), so text cannot collide with an inner node."""
    return sha2(concat(lit(f"{level}:"), content), 256)
