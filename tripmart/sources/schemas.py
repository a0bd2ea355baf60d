"""Schemas of the upstream tables and the raw layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Columns = dict[str, DataType]

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(12, 2)
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Trip fields reported by the taximeter. Codes and zone IDs are strings; amounts are in dollars.
TRIP_FIELDS: Columns = {
    "vendor_id": TEXT,
    "pickup_datetime": TIMESTAMP_NTZ,
    "dropoff_datetime": TIMESTAMP_NTZ,
    "passenger_count": INT,
    "trip_distance": DECIMAL,
    "rate_code": TEXT,
    "store_and_fwd_flag": TEXT,
    "payment_type": TEXT,
    "fare_amount": DECIMAL,
    "extra": DECIMAL,
    "mta_tax": DECIMAL,
    "tip_amount": DECIMAL,
    "tolls_amount": DECIMAL,
    "imp_surcharge": DECIMAL,
    "total_amount": DECIMAL,
    "pickup_location_id": TEXT,
    "dropoff_location_id": TEXT,
}

ROUTE = ("pickup_location_id", "dropoff_location_id")

# Records have no ID, so this natural key identifies a trip.
TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE)

# The same key reordered for grouping and joining. Spark sorts much faster with a high-cardinality leading column.
TRIP_KEY_BY_TIME = ("pickup_datetime", "dropoff_datetime", *ROUTE, "vendor_id")

FILE_MONTH: Columns = {"data_file_year": INT, "data_file_month": INT}

RAW_TRIP_COLUMNS: Columns = TRIP_FIELDS | FILE_MONTH

ZONE_COLUMNS: Columns = {"zone_id": TEXT, "zone_name": TEXT, "borough": TEXT}

FEED_COLUMNS: Columns = {
    "feed_id": BIGINT,
    "received_at": TIMESTAMP_NTZ,
} | RAW_TRIP_COLUMNS

MESSAGE_COLUMNS: Columns = {
    "message_id": BIGINT,
    "received_at": TIMESTAMP_NTZ,
    "payload": TEXT,
}

FILE_LINE_COLUMNS: Columns = {"file_name": TEXT, "line_no": BIGINT, "line": TEXT}

CORRECTION_COLUMNS: Columns = {
    "correction_id": BIGINT,
    "issued_at": TIMESTAMP_NTZ,
    "correction_type": TEXT,
    **{name: TRIP_FIELDS[name] for name in TRIP_KEY},
    "fare_cents": BIGINT,
    "tip_cents": BIGINT,
    "total_cents": BIGINT,
    "remark": TEXT,
}

REVISION_COLUMNS: Columns = {
    "revision_id": BIGINT,
    "revised_at": TIMESTAMP_NTZ,
} | ZONE_COLUMNS


def to_struct_type(columns: Columns) -> StructType:
    """Convert a column mapping to a Spark schema with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
