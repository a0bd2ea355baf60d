"""Parsing of CSV trip files, using each file's own header.

The input is one row per line (`file_name`, `line_no`, `line`). Headers are joined to the lines, so a
file never has to be processed by a single task, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    lower,
    regexp_extract,
    transform,
)

from tripmart.functions.columns import any_of, first_matching_label
from tripmart.functions.text import parse_strictly, split_csv
from tripmart.operators.parallelism import ensure_min_partitions
from tripmart.operators.ranking import running
from tripmart.sources.schemas import FILE_MONTH, RAW_TRIP_COLUMNS, TRIP_FIELDS
from tripmart.sources.scratch import materialize

# Line rejection reasons. All except `BAD_VALUE` are structural errors.
NO_HEADER = "no_header"
BAD_QUOTES = "bad_quotes"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_YEAR_AND_MONTH = r"(\d{4})-(0[1-9]|1[0-2])"


def read_numbered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the text files in a directory, numbering the lines of each file.

    Spark splits large files into blocks. Lines get sequential IDs within their block, which are then
    offset by the cumulative line counts of the preceding blocks.
    """
    block_key = ["file_name", "file_block_start"]
    lines_df = spark.read.text(input_dir).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    lines_df = materialize(lines_df, "lines")
    last_line_no = F.sum("lines").over(running(["file_name"], "file_block_start"))
    offsets_df = (
        lines_df.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_key, (last_line_no - col("last_serial")).alias("shift"))
    )
    return lines_df.join(materialize(offsets_df, "blocks"), block_key).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return the lowercase column names (`header`) of each file that has a first line."""
    names = transform(split_csv(col("line")), lambda name: lower(name))
    return materialize(
        lines_df.filter(col("line_no") == 1).select("file_name", names.alias("header")),
        "headers",
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse non-header lines into the raw trip columns and add a rejection `reason`, which is null for valid lines."""
    column_positions_df = headers_df.selectExpr(
        "file_name",
        "array_size(header) AS width",
        *[
            f"nullif(int(array_position(header, '{name}')), 0) AS {name}_at"
            for name in TRIP_FIELDS
        ],
    )
    text_fields_df = (
        ensure_min_partitions(lines_df.filter(col("line_no") != 1))
        .join(column_positions_df, "file_name", "left")
        .withColumn("fields", split_csv(col("line")))
        .selectExpr(
            "*",
            *[
                f"nullif(try_element_at(fields, {name}_at), '') AS {name}_text"
                for name in TRIP_FIELDS
            ],
        )
    )
    parsed_fields = {
        name: parse_strictly(col(f"{name}_text"), data_type)
        for name, data_type in TRIP_FIELDS.items()
    }
    file_month = {
        name: regexp_extract("file_name", _YEAR_AND_MONTH, group).try_cast("int")
        for group, name in enumerate(FILE_MONTH, start=1)
    }
    reason = first_matching_label(
        {
            NO_HEADER: isnull("width"),
            BAD_QUOTES: isnull("fields"),
            FIELD_COUNT: array_size("fields") != col("width"),
            BAD_VALUE: any_of(
                isnotnull(f"{name}_text") & isnull(name) for name in TRIP_FIELDS
            ),
        }
    )
    return text_fields_df.withColumns(parsed_fields | file_month).select(
        "file_name", "line_no", "line", reason.alias("reason"), *RAW_TRIP_COLUMNS
    )
