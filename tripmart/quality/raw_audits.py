"""Audits of upstream data before cleaning: duplicate keys, invalid codes, column ranges and mismatched totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tripmart.functions.columns import decode, null_as_false
from tripmart.functions.exact import MONEY_TOTAL_TYPE, to_hundredths
from tripmart.functions.times import from_micros, to_micros
from tripmart.models.codes import BOROUGHS, PAYMENT_TYPES, RATE_CODES, VENDORS
from tripmart.models.enriched import trip_id
from tripmart.quality.checks import AcceptedValues, count_candidate_failures
from tripmart.sources.schemas import (
    DECIMAL,
    FILE_MONTH,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    TRIP_FIELDS,
    TRIP_KEY,
)
from tripmart.sources.scratch import materialize
from tripmart.sources.trip_files import BAD_VALUE, extract_file_headers, parse_lines

TRIP_CODE_CHECKS = (
    AcceptedValues("vendor_id", VENDORS),
    AcceptedValues("rate_code", tuple(RATE_CODES)),
    AcceptedValues("payment_type", tuple(PAYMENT_TYPES)),
)
ZONE_CODE_CHECKS = (AcceptedValues("borough", BOROUGHS),)

# The charges that should add up to a record's total.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "imp_surcharge",
    "airport_fee",
)


def find_duplicate_trip_keys(raw_trips: DataFrame) -> DataFrame:
    """Find trip keys that occur more than once. If `versions` is 1, the records are exact duplicates."""
    return (
        raw_trips.groupBy(*TRIP_FIELDS)
        .count()
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("fare_amount").alias("lowest_fare"),
            F.max("fare_amount").alias("highest_fare"),
        )
        .filter(col("copies") > 1)
        .select(
            *TRIP_KEY,
            trip_id().alias("trip_id"),
            "copies",
            "versions",
            "lowest_fare",
            "highest_fare",
        )
    )


def find_unaccepted_values(
    df: DataFrame, checks: Sequence[AcceptedValues]
) -> DataFrame:
    """Return each value that is not in its column's accepted list, with its row count and share of all rows."""
    counts = materialize(count_candidate_failures(df, checks), "codes")
    total_rows = counts.filter(col("check") == 0).agg(F.sum("suspects")).scalar()
    column_names = {
        str(index): check.column_name for index, check in enumerate(checks, start=1)
    }
    return counts.filter(col("check") > 0).select(
        decode(col("check").cast("string"), column_names).alias("column_name"),
        col("evidence").alias("bad_value"),
        col("suspects").alias("row_count"),
        (col("suspects") / total_rows).alias("row_share"),
    )


def profile_columns(raw_trips: DataFrame) -> DataFrame:
    """Compute the null count, exact cardinality and range of each trip column per file year.

    Columns are unpivoted and counted per value in a single scan. Most have low cardinality, so the
    two timestamp columns account for most of the shuffled data.
    """
    dtypes = list(TRIP_FIELDS.values())
    is_numeric = col("field").isin(
        [index for index, dtype in enumerate(dtypes) if dtype in (INT, DECIMAL)]
    )
    is_timestamp = col("field").isin(
        [index for index, dtype in enumerate(dtypes) if dtype == TIMESTAMP_NTZ]
    )
    is_null = isnull("text") & isnull("number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        raw_trips.select(
            "data_file_year",
            inline(array(*map(_encode_field_value, range(len(dtypes)), TRIP_FIELDS))),
        )
        .groupBy("data_file_year", "field", "text", "number")
        .count()
        .groupBy("data_file_year", "field")
        .agg(
            get(lit(list(TRIP_FIELDS)), "field").alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_numeric, F.min("number") / 100).alias("min_number"),
            when(is_numeric, F.max("number") / 100).alias("max_number"),
            when(is_numeric, count_rows_where(col("number") <= 0)).alias(
                "non_positive_count"
            ),
            from_micros(when(is_timestamp, F.min("number"))).alias("min_time"),
            from_micros(when(is_timestamp, F.max("number"))).alias("max_time"),
        )
        .drop("field")
    )


def _encode_field_value(index: int, name: str) -> Column:
    """Encode a field's value as text or as an integer: microseconds for timestamps, otherwise hundredths."""
    text = lit(None).cast("string")
    number = lit(None).cast("bigint")
    if TRIP_FIELDS[name] == TEXT:
        text = col(name)
    else:
        number = (
            to_micros(name)
            if TRIP_FIELDS[name] == TIMESTAMP_NTZ
            else to_hundredths(name)
        )
    return struct(lit(index).alias("field"), text.alias("text"), number.alias("number"))


def reconcile_total_amounts(trips_with_airport_fee: DataFrame) -> DataFrame:
    """Summarize discrepancies between the total and the sum of the charges, by vendor and file month."""
    discrepancy = col("total_amount") - sum(zeroifnull(name) for name in CHARGES)
    return (
        trips_with_airport_fee.filter(isnotnull("total_amount"))
        .withColumn("gap", discrepancy.cast(MONEY_TOTAL_TYPE))
        .groupBy("vendor_id", *FILE_MONTH)
        .agg(
            count("*").alias("checked_rows"),
            count_if(col("gap") > 0).alias("over_rows"),
            count_if(col("gap") < 0).alias("under_rows"),
            F.sum("gap").cast(MONEY_TOTAL_TYPE).alias("net_gap"),
            F.max(F.abs("gap")).alias("largest_gap"),
        )
    )


def audit_trip_files(lines: DataFrame) -> DataFrame:
    """Count the lines of each trip file that would load or fail, and compare its header with the raw schema."""
    headers = extract_file_headers(lines)
    reason = col("reason")
    line_conditions = {
        "data_lines": lit(True),
        "loaded_lines": reason.isNull(),
        "bad_shape_lines": null_as_false(reason != BAD_VALUE),
        "bad_value_lines": null_as_false(reason == BAD_VALUE),
    }
    counts = (
        parse_lines(lines, headers)
        .groupBy("file_name", "reason")
        .count()
        .groupBy("file_name")
        .agg(
            *[
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in line_conditions.items()
            ]
        )
    )
    expected_cols = lit(list(TRIP_FIELDS))
    actual_cols = coalesce("header", array())
    return counts.join(headers, "file_name", "full").select(
        "file_name",
        *[zeroifnull(name).alias(name) for name in line_conditions],
        array_join(sort_array(array_except(expected_cols, actual_cols)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(actual_cols, expected_cols)), ",").alias(
            "extra_columns"
        ),
    )
