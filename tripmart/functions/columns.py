"""Column helpers for predicates, code lookups and surrogate keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    md5,
    try_element_at,
    when,
)

ColumnOrName = Column | str

# Placeholder for nulls in a surrogate key, so that (null, 'a') and ('a', null) hash differently.
NULL_KEY_PART = "_null_"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate or store."""
    return coalesce(condition, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, or to null if it is unknown. Uses a literal map to avoid a join."""
    lookup = create_map(*[lit(text) for entry in labels.items() for text in entry])
    return try_element_at(lookup, as_column(code))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Build a deterministic, non-null key: the MD5 hex digest of the columns cast to strings and joined by '-'."""
    string_cols = [
        coalesce(as_column(col).cast("string"), lit(NULL_KEY_PART)) for col in cols
    ]
    return md5(concat_ws("-", *string_cols))
