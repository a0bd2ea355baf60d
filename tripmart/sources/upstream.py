"""Readers for the upstream directory, which holds one Parquet table per record type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import schemas
from tripmart.sources.schemas import Columns, to_struct_type


class MissingColumnsError(ValueError):
    """Raised when an upstream table is missing required columns."""


def read_declared_columns(
    spark: SparkSession, path: str, columns: Columns
) -> DataFrame:
    """Read the declared columns of a Parquet table, in their declared order and types.

    Passing a schema to the reader would silently fill columns dropped upstream with nulls, so the
    table's actual schema is validated first. Unsafe type conversions also fail.
    """
    df = spark.read.parquet(path)
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df.to(to_struct_type(columns))


@dataclass(frozen=True)
class Upstream:
    """Reads the tables under `folder`, each stored as a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    def trips(self) -> DataFrame:
        """Read the batch trip records with the raw layer's columns."""
        return self._read("trip_records", schemas.RAW_TRIP_COLUMNS)

    def trips_with_airport_fee(self) -> DataFrame:
        """Read the batch trip records including `airport_fee`, the only charge the raw layer omits."""
        return self._read(
            "trip_records", schemas.RAW_TRIP_COLUMNS | {"airport_fee": schemas.DECIMAL}
        )

    def zones(self) -> DataFrame:
        """Read the zone lookup table without its geometries."""
        return self._read("zone_lookup", schemas.ZONE_COLUMNS)

    def zone_revisions(self) -> DataFrame:
        """Read the updates to the zone lookup table. Each row is a zone's full new state."""
        return self._read("zone_revisions", schemas.REVISION_COLUMNS)

    def corrections(self) -> DataFrame:
        """Read the back-office amendments and voids of batch trip records."""
        return self._read("trip_corrections", schemas.CORRECTION_COLUMNS)

    def feed(self) -> DataFrame:
        """Read the archive of the live feed, which delivers individual trip records."""
        return self._read("trip_feed", schemas.FEED_COLUMNS)

    def messages(self) -> DataFrame:
        """Read the archive of the JSON trip message stream."""
        return self._read("trip_messages", schemas.MESSAGE_COLUMNS)

    def file_lines(self) -> DataFrame:
        """Read the numbered lines of the CSV trip files."""
        return self._read("trip_file_lines", schemas.FILE_LINE_COLUMNS)

    def _read(self, table_name: str, columns: Columns) -> DataFrame:
        return read_declared_columns(
            self.spark, f"{self.folder}/{table_name}.parquet", columns
        )
