"""Atomic table replacement, so readers never see a missing or partially written table.

A table alternates between two directories. A new version is written to the inactive one and committed
by adding an empty marker file with the next version number beside its data. A failed write therefore
has no visible effect, and in-flight readers keep their files until the replacement after next.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tripmart.sources.files import list_matching_names, write_new_file

_VERSION_MARKER_PREFIX = "_VERSION_"


@dataclass(frozen=True)
class Version:
    """One version of the table at `root`. Version 0 denotes an unversioned directory."""

    spark: SparkSession
    root: str
    number: int

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Version:
        """Return the latest committed version."""
        markers = list_matching_names(
            spark, f"{root}/{{odd,even}}/{_VERSION_MARKER_PREFIX}*"
        )
        return cls(
            spark,
            root,
            max(
                (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers),
                default=0,
            ),
        )

    @property
    def path(self) -> str:
        """The plain Parquet directory that holds this version's data."""
        return (
            f"{self.root}/{'odd' if self.number % 2 else 'even'}"
            if self.number
            else self.root
        )

    def successor(self) -> Version:
        """Return the next version to write."""
        return replace(self, number=self.number + 1)

    def publish(self) -> None:
        """Commit this version as the current one. Its data must already be fully written."""
        write_new_file(
            self.spark, f"{self.path}/{_VERSION_MARKER_PREFIX}{self.number}", b""
        )
