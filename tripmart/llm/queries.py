"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tripmart.llm.embeddings import group_embeddings
from tripmart.llm.languages import train_language_identifier
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeats import remove_duplicate_substrings
from tripmart.llm.sentence_pieces import decode_pieces, encode_pieces
from tripmart.llm.simhash import find_near_duplicate_groups
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokenizing import resolve_tokenizer_path
from tripmart.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tripmart.operators.parallelism import ensure_min_partitions
from tripmart.sources.scratch import create_scratch_dir

END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# URL filtering rules for the crawl, as (action, host, path) tuples.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each one's offset, token count and checksum."""
    token_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        token_dir,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in earlier documents and return removal stats and a hash of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def dropout_segmentations(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE-dropout and flag whether decoding is lossless."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return decode_pieces(encode_pieces(docs, model_path, seed=seed), model_path).select(
        "doc_id",
        "ids",
        array_size("ids").cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("lossless"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_VOCABULARY),
        END_ID,
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity threshold of 0.9, with the audited recall."""
    groups, recall = group_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.withColumn("audited_recall", lit(recall))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = train_language_identifier(docs.filter("NOT held_out")).identify(
        docs.select("doc_id", "held_out", "text")
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (Hamming distance up to 4)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
