"""A standby copy of selected partitions that serves reads while their files are rewritten.

Spark overwrites a partition by deleting its directory and moving a new one in, so a crash between
those steps loses the partition. Each switch to or from the copy is atomic because it creates a single
empty marker file: the copy is active while the marker count is odd.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.files import list_matching_names, write_new_file

# Parquet readers of the table skip directories whose names start with an underscore.
_DATA_DIR = "_standby/rows"
_SWITCH_MARKER_PREFIX = "_standby/_SWITCH_"


@dataclass(frozen=True)
class StandbyCopy:
    """The standby copy for the Parquet directory at `path`."""

    spark: SparkSession
    path: str

    def is_active(self) -> bool:
        """Return whether the copied partitions must be read from the standby copy."""
        return self._switches() % 2 == 1

    def rows(self) -> DataFrame:
        """Read the rows of an active copy."""
        return self.spark.read.parquet(f"{self.path}/{_DATA_DIR}")

    def activate(self, df: DataFrame) -> None:
        """Write `df` to an inactive copy, then switch reads to it. `df` must contain complete partitions."""
        df.write.mode("overwrite").parquet(f"{self.path}/{_DATA_DIR}")
        self._switch()

    def retire(self) -> None:
        """Switch reads back to the table, leaving the copy's files in place for in-flight readers."""
        self._switch()

    def clear(self) -> None:
        """Free the storage used by a retired copy."""
        self.spark.range(0).write.mode("overwrite").parquet(f"{self.path}/{_DATA_DIR}")

    def _switches(self) -> int:
        return len(
            list_matching_names(self.spark, f"{self.path}/{_SWITCH_MARKER_PREFIX}*")
        )

    def _switch(self) -> None:
        write_new_file(
            self.spark,
            f"{self.path}/{_SWITCH_MARKER_PREFIX}{self._switches() + 1}",
            b"",
        )
