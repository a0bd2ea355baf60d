"""Declarative data quality checks. Each can return its failures, and all checks on a table run in a single pass."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tripmart.functions.columns import any_of
from tripmart.operators.joins import look_up

PASS = "pass"
FAIL = "fail"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for column checks. By default, each row flagged by `is_suspect` counts as one failure."""

    name: ClassVar[str]
    column_name: str

    def columns(self) -> tuple[str, ...]:
        """Return the columns this check validates."""
        return (self.column_name,)

    def refers_to(self) -> tuple[str, ...]:
        """Return the names of the other models this check references."""
        return ()

    def prepare(self, df: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
        """Add any columns that `is_suspect` needs from the referenced models."""
        return df

    @abstractmethod
    def is_suspect(self) -> Column:
        """Return a predicate that flags rows that may violate the check."""

    def evidence(self) -> Column:
        """Return the string grouping key used to count flagged rows."""
        return lit("")

    def failures(self, flagged_count: Column) -> Column:
        """Return the failure count for a group of `flagged_count` rows with the same `evidence` key."""
        return flagged_count

    def failing(
        self, df: DataFrame, models: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return one row per failure."""
        return (
            self.prepare(df, models or {}).filter(self.is_suspect()).select(*df.columns)
        )


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"

    def is_suspect(self) -> Column:
        return isnull(self.column_name)


@dataclass(frozen=True)
class NonNegative(Check):
    """Check that the `amounts` columns are non-negative, reporting them together under `column_name`. Nulls pass."""

    name = "non_negative"
    amounts: tuple[str, ...]

    def columns(self) -> tuple[str, ...]:
        return self.amounts

    def is_suspect(self) -> Column:
        return any_of(col(name) < 0 for name in self.amounts)


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against the `key` column of `model`. Nulls pass; each orphan row is a failure."""

    name = "relationships"
    model: str
    key: str

    def refers_to(self) -> tuple[str, ...]:
        return (self.model,)

    def prepare(self, df: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = models[self.model].select(self.key).distinct()
        return look_up(
            df, self.column_name, parent_keys, self.key, {self.key: self._match}
        )

    def is_suspect(self) -> Column:
        return isnotnull(self.column_name) & isnull(self._match)

    @property
    def _match(self) -> str:
        return f"_{self.column_name}_in_{self.model}_{self.key}"


@dataclass(frozen=True)
class ValueCheck(Check):
    """Base class for checks that count one failure per distinct value with more than `rows_allowed` flagged rows."""

    rows_allowed: ClassVar[int]

    def evidence(self) -> Column:
        return col(self.column_name).cast("string")

    def failures(self, flagged_count: Column) -> Column:
        return (flagged_count > self.rows_allowed).cast("bigint")

    def failing(
        self, df: DataFrame, models: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        counts = (
            super()
            .failing(df, models)
            .groupBy(self.column_name)
            .agg(count("*").alias("row_count"))
        )
        return counts.filter(col("row_count") > self.rows_allowed)


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that the column contains no duplicate values. Nulls pass."""

    name = "unique"
    rows_allowed = 1

    def is_suspect(self) -> Column:
        return isnotnull(self.column_name)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that every value exactly matches one of `values`. Nulls pass."""

    name = "accepted_values"
    rows_allowed = 0
    values: tuple[str, ...]

    def is_suspect(self) -> Column:
        return ~col(self.column_name).isin(*self.values)


def not_null(*columns: str) -> tuple[Check, ...]:
    """Return a `NotNull` check for each column."""
    return tuple(NotNull(name) for name in columns)


def primary_key(column: str) -> tuple[Check, ...]:
    """Return the `NotNull` and `Unique` checks for a primary key column."""
    return NotNull(column), Unique(column)


def count_candidate_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count flagged rows as `suspects`, grouped by `check` (1-based index) and `evidence`.

    Index 0 holds the total row count. The table is scanned and shuffled once, regardless of the number of checks.
    """
    group_keys = array(
        lit(""), *[when(check.is_suspect(), check.evidence()) for check in checks]
    )
    return (
        df.select(posexplode(group_keys).alias("check", "evidence"))
        .filter(isnotnull("evidence"))
        .groupBy("check", "evidence")
        .agg(count("*").alias("suspects"))
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    models: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with its failure count, its status and the table's `row_count`."""
    for check in checks:
        df = check.prepare(df, models or {})

    def sum_for_check(index: int, value: Column) -> Column:
        return coalesce(F.sum(when(col("check") == index, value)), lit(0))

    flagged_count = col("suspects")
    results = [
        struct(
            lit(check.name),
            lit(check.column_name),
            sum_for_check(index, check.failures(flagged_count)),
        )
        for index, check in enumerate(checks, start=1)
    ]
    return (
        count_candidate_failures(df, checks)
        .agg(
            array(*results).alias("outcomes"),
            sum_for_check(0, flagged_count).alias("row_count"),
        )
        .select(
            inline("outcomes").alias("check_name", "column_name", "failures"),
            "row_count",
        )
        .withColumn("status", when(col("failures") == 0, PASS).otherwise(FAIL))
    )
