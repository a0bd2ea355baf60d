"""Edge table transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct

ENDPOINT_COLUMNS = ("source", "target")


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit every edge in both directions, preserving its other columns."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    attribute_cols = [name for name in edges_df.columns if name not in ENDPOINT_COLUMNS]
    return edges_df.select(
        inline(array(struct(*ENDPOINT_COLUMNS), reversed_edge)), *attribute_cols
    )


def contract_by_label(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the `label` of the corresponding `node`."""
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_labels_df = labels_df.select(col("node").alias(endpoint), "label")
        edges_df = (
            edges_df.join(endpoint_labels_df, endpoint)
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges_df


def relabel(labels_df: DataFrame, parent_labels_df: DataFrame) -> DataFrame:
    """Replace each `label` that is a `node` in `parent_labels_df` with that node's label, keeping the rest."""
    mapping_df = parent_labels_df.select(
        col("node").alias("label"), col("label").alias("_onward")
    )
    resolved_label = coalesce("_onward", "label")
    return (
        labels_df.join(mapping_df, "label", "left")
        .withColumn("label", resolved_label)
        .select(*labels_df.columns)
    )
