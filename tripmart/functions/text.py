"""Strict string parsing: values that do not exactly match the expected format become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Matches one field and its trailing comma. A field is quoted (inner quotes doubled), unquoted or empty.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse a string as a timestamp, integer or decimal. A plain cast would also trim, round and accept '1e3'."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_pattern_for_type(data_type)}\z"), text.try_cast(data_type)
    )


def _get_pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, TimestampNTZType):
        return r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    if isinstance(data_type, DecimalType):
        return rf"-?\d+(\.\d{{1,{data_type.scale}}})?"
    if isinstance(data_type, IntegralType):
        return r"-?\d+"
    raise TypeError(f"no strict spelling is defined for {data_type.simpleString()}")


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, or return null if its quoting is malformed.

    `from_csv` needs the field count up front and silently repairs malformed quotes, so it can't
    detect truncated lines. Lines without quotes use a plain split as a fast path.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    is_well_formed = array_join(fields, ",") == line
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
