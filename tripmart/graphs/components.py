"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from tripmart.graphs.edges import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    contract_by_label,
    relabel,
)
from tripmart.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign each `node` of an undirected graph a `label`: a representative node of its component.

    Each step contracts every node into the node with the lowest hash among itself and its neighbours.
    This removes a constant fraction of the nodes, so a chain of n nodes takes about log n steps.
    """
    return _label_components(
        materialize(
            symmetrize_edges(edges_df.select(*ENDPOINT_COLUMNS)).distinct(), "edges"
        ),
        step=0,
    )


def _label_components(edges_df: DataFrame, step: int) -> DataFrame:
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(step)).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ENDPOINT_COLUMNS
    ]
    labels_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.min(least(*hashed_endpoints))["node"].alias("label")
    )
    if edges_df.isEmpty():
        return labels_df
    labels_df = materialize(labels_df, "labels")
    contracted_df = (
        contract_by_label(edges_df, labels_df)
        .filter(col("source") != col("target"))
        .distinct()
    )
    return relabel(
        labels_df, _label_components(materialize(contracted_df, "edges"), step + 1)
    )
