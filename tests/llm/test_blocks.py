"""Skew tests: a duplicated row making up a third of a table is spread across tasks without losing or adding rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import DOCS_SCHEMA, create_df, generate_text
from tests.llm.test_token_files import make_reference_encoder
from tripmart.llm.blocks import BlockPlan, number_duplicates
from tripmart.llm.packing import pack_documents
from tripmart.llm.queries import BYTE_VOCABULARY, END_ID
from tripmart.llm.repeats import remove_duplicate_substrings
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.token_files import read_manifest, read_token_files, write_token_files
from tripmart.llm.tokenizing import resolve_tokenizer_path

COPIES = 300
BLOCK_BYTES = 25_000
HOT_KEY_DOC = (None, generate_text(1000, 25))
UNIQUE_DOCS = [(doc_id, generate_text(doc_id, 25)) for doc_id in range(2 * COPIES)]
SKEWED_DOCS = UNIQUE_DOCS + [HOT_KEY_DOC] * COPIES


@pytest.fixture(scope="module")
def token_counts():
    encode = make_reference_encoder(resolve_tokenizer_path(BYTE_VOCABULARY))
    return Counter((doc_id, len(encode(text))) for doc_id, text in SKEWED_DOCS)


def test_hot_id_is_detected_from_duplicate_rows_not_one_long_text(spark):
    assert BlockPlan.measure(create_df(spark, SKEWED_DOCS), BLOCK_BYTES).has_hot_id
    assert BlockPlan.measure(
        create_df(spark, [(1, "x" * 900), (1, None)]), 500
    ) == BlockPlan(3, has_hot_id=False)
    assert BlockPlan.measure(create_df(spark, []), 500) == BlockPlan(
        1, has_hot_id=False
    )


def test_duplicates_are_numbered_from_zero_across_partitions(spark):
    counts = {
        (None, None): 1000,
        (1, "a"): 1,
        (1, "b"): 2,
        (2, "b"): 3,
        (3, ""): 16,
        (3, None): 17,
    }
    numbered_df = number_duplicates(create_df(spark, list(Counter(counts).elements())))
    actual = rows(numbered_df.withColumn("task", spark_partition_id()))
    expected = [
        (*row, copy_index)
        for row, count in counts.items()
        for copy_index in range(count)
    ]
    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 400


def test_duplicate_rows_are_packed_across_blocks(spark, token_counts):
    pieces = pack_documents(
        create_df(spark, SKEWED_DOCS),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        END_ID,
        block_bytes=BLOCK_BYTES,
    )
    pieces = pieces.collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert (
        Counter((piece.doc_id, piece.doc_tokens) for piece in first_pieces)
        == token_counts
    )
    assert sum(piece.length for piece in pieces) == sum(
        num_tokens for _, num_tokens in token_counts.elements()
    )
    assert (
        max(
            Counter(
                piece.sequence_id >> 32
                for piece in first_pieces
                if piece.doc_id is None
            ).values()
        )
        < COPIES / 4
    )


def test_duplicate_rows_are_written_across_files(spark, tmp_path, token_counts):
    folder = str(tmp_path / "tokens")
    write_token_files(
        create_df(spark, SKEWED_DOCS),
        folder,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        END_ID,
        BLOCK_BYTES,
    )
    actual = rows(read_token_files(spark, folder), "start", "doc_id", "n_tokens")
    assert [doc_id for _, doc_id, _ in actual] == [None] * COPIES + list(
        range(2 * COPIES)
    )
    assert Counter(row[1:] for row in actual) == token_counts
    assert max(rows(read_manifest(spark, folder), "n_docs")) < (COPIES / 2,)


def test_substring_dedup_applies_to_every_duplicate_row_and_preserves_other_columns(
    spark,
):
    passage = generate_text(1, 20)
    unique_text = "|" + generate_text(2, 20)
    sources = [f"source {i % 7}" for i in range(COPIES)]
    unchanged = [
        (1, passage, None),
        (2, None, "a"),
        (2, "", "a"),
        (None, None, "a"),
        (None, None, "a"),
    ]
    docs_df = create_df(
        spark,
        unchanged + [(None, passage + unique_text, source) for source in sources],
        f"{DOCS_SCHEMA}, key string",
    )
    docs_df = docs_df.withColumns(
        {"copy": create_map(lit("a"), lit(1)), "count": lit(0)}
    )
    actual = remove_duplicate_substrings(docs_df, block_bytes=BLOCK_BYTES).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        unchanged + [(None, unique_text, source) for source in sources]
    )
    assert all(row[3:5] == ({"a": 1}, 0) for row in actual)


def test_near_dedup_pre_aggregates_duplicate_rows(spark):
    deduped_df = drop_near_duplicates(create_df(spark, SKEWED_DOCS))
    assert "partial_min_by" in get_physical_plan(
        deduped_df
    ) and "Window" not in get_physical_plan(deduped_df)
    assert rows(deduped_df) == [HOT_KEY_DOC, *UNIQUE_DOCS]


def test_near_dedup_skips_aggregation_for_unique_rows(spark):
    deduped_df = drop_near_duplicates(
        create_df(spark, [*UNIQUE_DOCS, (None, UNIQUE_DOCS[0][1])])
    )
    assert "min_by" not in get_physical_plan(deduped_df)
    assert rows(deduped_df) == UNIQUE_DOCS
