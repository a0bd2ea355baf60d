"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Handling of nulls, empty and long texts, duplicate rows
and empty tables is documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from tripmart.llm.languages import train_language_identifier
from tripmart.llm.packing import pack_documents
from tripmart.llm.queries import END_ID, WORD_VOCABULARY, read_table
from tripmart.llm.repeats import remove_duplicate_substrings
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.tokenizing import resolve_tokenizer_path
from tripmart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labels and drop documents in unknown languages or with no letters."""
    predictions_df = train_language_identifier(docs).identify(
        docs.select("text", struct("*").alias("row"))
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates (SimHash Hamming distance <= 4) and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that occur in an earlier document, and drop any document this empties."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata), min_bytes=50
    ).filter("size(removed) = 0 OR text != ''")
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 512 to 4096 tokens, returning one row per piece."""
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), END_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
