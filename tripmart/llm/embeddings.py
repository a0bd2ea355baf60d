"""Near-duplicate detection by embedding cosine similarity, using a proximity graph with a recall audit."""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripmart.llm.components import with_component_minimum
from tripmart.llm.expressions import total
from tripmart.llm.partitioning import salted_join
from tripmart.llm.vector_index import (
    EDGE,
    LINKS,
    GraphSettings,
    VectorIndex,
    as_matrix,
    cosine_similarity,
)
from tripmart.llm.workers import Arrays, map_cogroups
from tripmart.sources.scratch import materialize


class EmbeddingGroups(NamedTuple):
    """Grouping result: one row per vector, plus the search recall measured on the audit sample."""

    rows: DataFrame
    recall: float


def group_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
    probes: int = 4,
    beam_width: int = 16,
    audit_every: int = 100,
    min_recall: float = 0.95,
) -> EmbeddingGroups:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, using approximate search.

    Each output row has `vec_id`, `n_links` (number of directly linked rows), `component_id` (the minimum
    id in its connected component) and `kept` (whether it has that id). Every link is verified in double
    precision.

    To audit recall, vectors whose id is divisible by `audit_every` are also compared with all others by
    brute force. While either overall or mean per-vector recall is below `min_recall`, the search is
    retried with `probes` and `beam_width` doubled. The audit cost is quadratic in the row count, so
    increase `audit_every` for larger inputs.

    Identical vectors are indexed once and links are encoded as bitmasks, so a dense cluster does not
    explode into one row per pair. Vectors that are null, empty or zero, or contain a null or non-finite
    value, have no links. Shorter vectors are treated as zero-padded. Duplicate rows link to each other
    and are kept or dropped together. `component_id` is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or min(probes, beam_width, audit_every) < 1:
        raise ValueError(
            "the threshold is a cosine, and probes, beam and audit_every are positive"
        )
    cleaned_df = vectors.select(
        col("vec_id").cast("long"),
        _valid_embedding_or_null(col("embedding")).alias("vector"),
    )
    agg_exprs = (
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        bool_or(col("vec_id") % audit_every == 0).alias("audited"),
    )
    distinct_vectors = materialize(
        cleaned_df.filter("vector IS NOT NULL").groupBy("vector").agg(*agg_exprs),
        "vectors",
    )
    index = VectorIndex.build(distinct_vectors, settings)
    ground_truth = materialize(_count_links_brute_force(index, threshold), "audit")
    while True:
        search_results = index.search_all(threshold, probes, beam_width)
        degrees = materialize(_compute_degrees(search_results, index.nodes), "degrees")
        if (recall := _compute_recall(degrees, ground_truth)) >= min_recall:
            break
        if probes >= len(index.centres.value) and beam_width >= 2 * settings.shard_rows:
            raise RuntimeError(
                f"even an exhaustive search reaches a recall of only {recall:.4f}"
            )
        probes = 2 * probes
        beam_width = min(2 * beam_width, 2 * settings.shard_rows)

    edges = search_results.filter(col("kind") == EDGE).select(
        col("node").alias("source"), "target"
    )
    digest = struct(xxhash64("vector"), xxhash64(F.size("vector"), "vector")).alias(
        "digest"
    )
    n_links = (col("copies") - 1 + coalesce("linked_rows", lit(0))).alias("n_links")
    nodes = index.nodes.select("node", "first_id", "copies", digest).join(
        degrees, "node", "left"
    )
    component_lookup = with_component_minimum(nodes, edges, "first_id").select(
        "digest", n_links, "minimum"
    )
    component_id = coalesce("minimum", "vec_id")
    result = salted_join(
        cleaned_df.select("vec_id", digest),
        component_lookup,
        "digest",
        spread_by="vec_id",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
    return EmbeddingGroups(result, recall)


def _valid_embedding_or_null(embedding: Column) -> Column:
    vector = embedding.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _compute_degrees(search_results: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the neighbours of each `node` and the input rows those neighbours represent."""
    bitmasks = (
        search_results.filter(col("kind") == LINKS)
        .groupBy("node", "target")
        .agg(bit_or("bits").alias("bits"))
    )
    duplicate_entry = struct(
        (col("node") % 64).cast("int").alias("bit"), (col("copies") - 1).alias("rows")
    )
    duplicates = nodes.filter("copies > 1").groupBy(
        shiftright("node", 6).alias("target")
    )
    duplicates = duplicates.agg(collect_list(duplicate_entry).alias("further"))
    duplicate_count = total(
        transform(
            "further", lambda entry: bit_get("bits", entry["bit"]) * entry["rows"]
        )
    )
    return (
        bitmasks.join(duplicates, "target", "left")
        .groupBy("node")
        .agg(
            F.sum(bit_count("bits")).alias("linked_nodes"),
            F.sum(bit_count("bits") + coalesce(duplicate_count, lit(0))).alias(
                "linked_rows"
            ),
        )
    )


def _count_links_brute_force(index: VectorIndex, threshold: float) -> DataFrame:
    """Count `true_links` per audited `node` by blockwise comparison with all nodes, omitting nodes with no links."""
    dimension, nodes = index.dimension, index.nodes
    sides = {"query_block": nodes.filter("audited"), "row_block": nodes}
    row_counts = nodes.agg(count_if("audited"), count("*")).first()
    block_counts = {
        name: size // index.shard_rows + 1 for name, size in zip(sides, row_counts)
    }

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        other_blocks = explode(
            sequence(lit(0), lit(block_counts[other_side] - 1))
        ).alias(other_side)
        return sides[side].select(
            "node",
            "vector",
            pmod(F.hash("draw"), lit(block_counts[side])).alias(side),
            other_blocks,
        )

    def count_links(queries: pa.Table, candidates: pa.Table) -> Arrays:
        is_match = (
            cosine_similarity(
                as_matrix(queries["vector"], dimension),
                as_matrix(candidates["vector"], dimension),
            )
            >= threshold
        )
        is_match &= queries["node"].to_numpy()[:, None] != candidates["node"].to_numpy()
        return {"node": queries["node"], "links": is_match.sum(axis=1)}

    tiles = assign_tiles("query_block", "row_block"), assign_tiles(
        "row_block", "query_block"
    )
    link_counts = map_cogroups(
        *tiles, list(sides), count_links, "node long, links long"
    )
    return (
        link_counts.filter("links > 0")
        .groupBy("node")
        .agg(F.sum("links").alias("true_links"))
    )


def _compute_recall(degrees: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of overall recall and mean per-vector recall.

    The per-vector mean prevents one dense, easily found cluster from masking many missed pairs.
    """
    found_links = least(coalesce("linked_nodes", lit(0)), "true_links")
    recall = least(
        try_divide(F.sum(found_links), F.sum("true_links")),
        avg(found_links / col("true_links")),
        lit(1.0),
    )
    return ground_truth.join(degrees, "node", "left").agg(recall).first()[0]
