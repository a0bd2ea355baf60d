"""Join and union helpers shared by the models.

No broadcast hints are used. Spark compares each side's size with its broadcast threshold, and if
both are too large it uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tripmart.functions.columns import all_of, first_matching_label


def look_up(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    key: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Left join dimension attributes under `aliases`, which supports role-playing dimensions.

    The dimension must be unique on `key`. Rows with an unmatched `foreign_key` are kept with null attributes.
    """
    attributes = dimension.select(
        col(key).alias("_key"), *[col(old).alias(new) for old, new in aliases.items()]
    )
    return df.join(attributes, col(foreign_key) == col("_key"), "left").drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def find_orphans(
    df: DataFrame, foreign_key: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return rows whose non-null `foreign_key` has no matching `key` in `parent`."""
    parent_keys = parent.select(col(key).alias(foreign_key))
    return (
        df.filter(col(foreign_key).isNotNull())
        .join(parent_keys, foreign_key, "left_anti")
        .select(*df.columns)
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two table versions, with the rows as `before` and `after` structs.

    `change_type` is 'added', 'removed' or 'changed'. For changed rows, `changed_columns` lists the
    differing columns in alphabetical order. Comparisons are null-safe.
    """
    value_cols = sorted(name for name in before.columns if name != key)
    old, new = col("before"), col("after")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, otherwise="changed"
    )
    changed_cols = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
    )
    return (
        before.select(key, struct(*value_cols).alias("before"))
        .join(after.select(key, struct(*value_cols).alias("after")), key, "full")
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change_type": change_type,
                "changed_columns": when(change_type == "changed", changed_cols),
            }
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
