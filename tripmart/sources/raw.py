"""Table specs for the raw layer, which stores upstream data as ingested."""

from tripmart.sources.schemas import (
    BIGINT,
    DATE,
    FILE_LINE_COLUMNS,
    MESSAGE_COLUMNS,
    RAW_TRIP_COLUMNS,
    TEXT,
    ZONE_COLUMNS,
)
from tripmart.sources.tables import TableSpec

# Late records can give one pickup day two file years. Partitioning by both lets each be overwritten independently.
RAW_TRIPS = TableSpec(
    "raw/trips",
    RAW_TRIP_COLUMNS | {"pickup_day": DATE},
    partition_by=("pickup_day", "data_file_year"),
)

RAW_ZONES = TableSpec("raw/zones", ZONE_COLUMNS)

RAW_FILE_TRIPS = TableSpec(
    "raw/file_trips",
    {"file_name": TEXT, "line_no": BIGINT} | RAW_TRIPS.columns,
    key=("file_name", "line_no"),
    partition_by=("pickup_day",),
)

REJECTED_LINES = TableSpec(
    "quarantine/file_lines",
    FILE_LINE_COLUMNS | {"reason": TEXT},
    key=("file_name", "line_no"),
)

REJECTED_MESSAGES = TableSpec(
    "quarantine/messages",
    MESSAGE_COLUMNS | {"reason": TEXT, "received_date": DATE},
    key=("message_id",),
    partition_by=("received_date",),
)
