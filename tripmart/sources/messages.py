"""Strict parsing of JSON trip messages, without coercing invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
    xxhash64,
)

from tripmart.functions.columns import any_of, first_matching_label
from tripmart.functions.text import parse_strictly
from tripmart.sources.schemas import TEXT, TIMESTAMP_NTZ, TRIP_FIELDS

# Message rejection reasons.
NOT_AN_OBJECT = "not_an_object"
NO_TRIP_FIELD = "no_trip_field"
BAD_VALUE = "bad_value"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each `payload` into trip columns and add a rejection `reason`, which is null for valid messages.

    Trip fields are read as variants to preserve each value's JSON type. Reading them directly as their
    target types would coerce the number 1 to vendor '1' and round a fare with three decimal places.
    """
    json_fields_df = _with_variant_fields(messages_df).selectExpr(
        "*",
        *[
            f"nullif(to_json(members.{name}), 'null') AS {name}_json"
            for name in TRIP_FIELDS
        ],
    )
    is_present = {name: isnotnull(f"{name}_json") for name in TRIP_FIELDS}
    reason = first_matching_label(
        {
            NOT_AN_OBJECT: isnull("members"),
            NO_TRIP_FIELD: ~any_of(is_present.values()),
            BAD_VALUE: any_of(is_present[name] & isnull(name) for name in TRIP_FIELDS),
        }
    )
    return json_fields_df.withColumns(
        {name: _cast_variant_field(name) for name in TRIP_FIELDS}
    ).select(*messages_df.columns, reason.alias("reason"), *TRIP_FIELDS)


def _with_variant_fields(messages_df: DataFrame) -> DataFrame:
    """Add `members`: the trip fields as variants if the payload is exactly one JSON object, otherwise null.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload is wrapped
    in an array with its own hash as a sentinel, which is the second element only if nothing trails the object.
    A duplicate trip field is ambiguous and invalidates the object; other fields may repeat.
    """
    sentinel = xxhash64("payload").cast("string")
    fields_ddl = ",".join(f"{name}:variant" for name in TRIP_FIELDS)
    wrapped = concat(
        lit('{"items":['), "payload", lit(',{"end_mark":'), sentinel, lit("}]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl},end_mark:string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    present_fields = F.filter(
        json_object_keys("payload"), lambda name: name.isin(*TRIP_FIELDS)
    )
    is_single_object = isnull("parsed.damage") & (
        get("parsed.items", 1)["end_mark"] == sentinel
    )
    has_unique_fields = size("given") == size(array_distinct("given"))
    return messages_df.withColumns(
        {"parsed": parsed, "given": present_fields}
    ).withColumn(
        "members", when(is_single_object & has_unique_fields, get("parsed.items", 0))
    )


def _cast_variant_field(name: str) -> Column:
    """Cast a field losslessly to its type, or return null. Numbers compare by value: 100, 100.0 and 1e2 are equal."""
    data_type = TRIP_FIELDS[name]
    json_text = col(f"{name}_json")
    if data_type in (TEXT, TIMESTAMP_NTZ):
        return when(
            json_text.startswith('"'),
            parse_strictly(col(f"members.{name}").cast("string"), data_type),
        )
    # Check against both types: decimal has the greater precision and double has the greater range.
    decimal_value = json_text.try_cast("decimal(38,27)")
    value = decimal_value.try_cast(data_type)
    return when(
        (value == decimal_value) & (value == json_text.try_cast("double")), value
    )
