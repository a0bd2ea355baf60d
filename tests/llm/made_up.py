"""Synthetic texts and tables for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block others row identity fingerprint tree ids decoded start length offset n_bytes removed kept_bytes lang_pred "
    "score rejected draw node vector digest place page host path rule verdict winner position level shard tie turn a.b"
).split()

PYTHON_OPERATORS = ("Python", "Pandas", "InArrow")


def generate_text(
    seed: int, num_words: int, syllables: str = "an er th in on re ou st ea ly"
) -> str:
    """Generate deterministic text from random syllables, with punctuation and line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "  Two  spaces,  a no-break one  and\u0085 lines \n\n end. ",
    "It's I'LL we've 'quoted'... 3.14, 1,000! a×. é. É, é. ΟΔΟΣ ΟΔΟΣ. İ ß ﬁ",
    "日本語のテキスト。 😀👩‍👩‍👧 \U0001f9ea \x00nul\x00a \x01 ▁mark <s> <|endoftext|> x<|endoftext|>. <0x41>",
    "a" * 3000,
    " " * 700 + "-" * 700,
    generate_text(0, 30_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Build edge-case and ordinary documents, with null, extreme and duplicate ids and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 + 9 * seed) for seed in range(1, 40)),
    ]
    docs = [(7 * i - 50, text) for i, text in enumerate(texts)]
    extreme_id_docs = [
        (-(2**63), generate_text(51, 30)),
        (2**63 - 2, generate_text(52, 30)),
    ]
    return [
        *docs,
        docs[20],
        (docs[21][0], generate_text(50, 30)),
        (None, generate_text(53, 30)),
        (None, None),
        *extreme_id_docs,
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each conflicting name that is not already present."""
    return df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
