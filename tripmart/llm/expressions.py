"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    sequence,
    size,
    struct,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Inside a lambda, Spark would otherwise re-evaluate it for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def split_array(
    items: Column, should_split: Callable[[Column, Column], Column]
) -> Column:
    """Split a non-empty array between adjacent elements for which `should_split` is true.

    Returns an array of structs holding each segment's start index (`first`) and elements (`items`).
    """

    def split_elements(elements: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return (
                (i == 0)
                | (i == size(elements))
                | should_split(get(elements, i - 1), get(elements, i))
            )

        def build_segments(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 1, size(boundaries) - 1),
                lambda start, i: struct(
                    start.alias("first"),
                    F.slice(elements, start + 1, get(boundaries, i + 1) - start).alias(
                        "items"
                    ),
                ),
            )

        return bind_once(
            F.filter(sequence(lit(0), size(elements)), is_boundary), build_segments
        )

    return bind_once(items, split_elements)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)
