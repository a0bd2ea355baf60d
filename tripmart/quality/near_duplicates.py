"""Detect near-duplicate trips, resent with timestamps a few seconds apart due to meter clock drift.

Two trips match if they share the same `BLOCKING_KEYS` and both timestamps are within the tolerance.
Clusters are the connected components of the match graph. The number of matching pairs can be quadratic,
so they are never enumerated. Instead, trips are bucketed into grid cells as wide as the tolerance. All
trips in a cell match, so cells are aggregated before any sort and only edges between cells are searched.
Most trips have no match and are removed by a hash-based prefilter before bucketing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripmart.functions.columns import all_of, any_of, null_as_false
from tripmart.functions.exact import floor_to
from tripmart.functions.times import SECOND, to_micros
from tripmart.graphs.components import connected_components
from tripmart.operators.ranking import running
from tripmart.operators.sieves import find_duplicate_hashes, build_bloom_filter
from tripmart.sources.schemas import ROUTE
from tripmart.sources.scratch import materialize

BLOCKING_KEYS = ("vendor_id", *ROUTE, "trip_distance", "fare_amount")

# Each trip is a 2D point with these timestamps as its coordinates.
_AXES = ("pickup", "dropoff")

# Offsets to half of a cell's neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_CELLS_PER_TILE = 120
_CELLS_PER_PERIOD = 12

# To limit join skew, salting spreads the trips of one cell or cluster across up to this many tasks.
_NUM_SALTS = 1024


def find_near_duplicates(fact: DataFrame, tolerance: int = 10 * SECOND) -> DataFrame:
    """Return trips in clusters of two or more, with the cluster's size and its earliest trip as `survivor_id`."""
    timestamps = [to_micros(f"{axis}_datetime").alias(axis) for axis in _AXES]
    trips = _find_candidate_trips(
        materialize(fact.select("trip_id", *timestamps, *BLOCKING_KEYS), "trips"),
        tolerance,
    )
    cell = struct(
        *[floor_to(col(axis), tolerance).alias(axis) for axis in _AXES], *BLOCKING_KEYS
    )
    bucketed_trips = trips.withColumns(
        {"cell": cell, "salt": pmod(F.hash("trip_id"), lit(_NUM_SALTS))}
    )
    points = materialize(
        bucketed_trips.select("trip_id", *_AXES, "cell", "salt"), "points"
    )
    cells = materialize(_explode_salts(_candidate_cells(points, tolerance)), "cells")
    candidates = materialize(points.join(cells, ["cell", "salt"]), "candidates")

    components = connected_components(_build_run_edges(candidates, tolerance)).toDF(
        "run", "label"
    )
    runs = cells.select("run", "salt").distinct().join(components, "run", "left")
    members = candidates.join(runs, ["run", "salt"]).withColumn(
        "cluster", coalesce("label", "run")
    )
    members = materialize(
        members.select("trip_id", "pickup", "cluster", "salt"), "members"
    )
    survivor_id = F.min(struct("pickup", "trip_id"))["trip_id"].alias("survivor_id")
    clusters = members.groupBy("cluster").agg(
        survivor_id, count("*").alias("cluster_size"), _collect_salts()
    )
    duplicates = members.join(
        _explode_salts(clusters.filter("cluster_size > 1")), ["cluster", "salt"]
    )
    return duplicates.select("trip_id", "survivor_id", "cluster_size")


def _find_candidate_trips(trips: DataFrame, tolerance: int) -> DataFrame:
    """Return every trip that has a match, plus a small number of false positives.

    Each trip is hashed into its pickup time bucket, and into the next bucket if that starts within the
    tolerance. Two matching trips therefore share the hash of the later trip's bucket and their blocking keys.
    """
    buckets = (
        floor_to(col("pickup") + offset, _CELLS_PER_PERIOD * tolerance)
        for offset in (0, tolerance)
    )
    key, next_key = (xxhash64(bucket, *BLOCKING_KEYS) for bucket in buckets)
    dup_keys = materialize(
        find_duplicate_hashes(trips, explode(array_distinct(array(key, next_key)))),
        "periods",
    )
    might_contain = build_bloom_filter(dup_keys, dup_keys.count())
    return trips.filter(might_contain(key) | might_contain(next_key))


def _collect_salts() -> Column:
    return collect_set("salt").alias("salt")


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", explode("salt"))


def _candidate_cells(points: DataFrame, tolerance: int) -> DataFrame:
    """Return cells whose trips may have a match, with a `run` ID that groups cells already known to be connected.

    Cells are partitioned into square tiles and sorted within each. A single-trip cell far from the tile
    boundary and from the previous and next cells cannot have a match, which prunes nearly all cells.
    Consecutive cells share a run if the last trip of one matches the first trip of the next, so most
    chains caused by clock drift are merged before the connected components step.
    """
    tile_size = _CELLS_PER_TILE * tolerance
    origin = {axis: col("cell")[axis] for axis in _AXES}
    tile = struct(
        *[floor_to(origin[axis], tile_size) for axis in _AXES],
        *[f"cell.{name}" for name in BLOCKING_KEYS],
    )
    tile_window = Window.partitionBy("tile").orderBy("cell")
    point = struct(*_AXES, "trip_id")
    first_point = col("first")
    prev_point = col("previous")
    is_candidate = any_of(
        [
            first_point != col("last"),
            origin["pickup"] - floor_to(prev_point["pickup"], tolerance) <= tolerance,
            col("following.pickup") - origin["pickup"] <= tolerance,
            *[
                pmod(origin[axis] + tolerance, lit(tile_size)) < 2 * tolerance
                for axis in _AXES
            ],
        ]
    )
    continues_run = null_as_false(
        all_of(
            F.abs(first_point[axis] - prev_point[axis]) <= tolerance for axis in _AXES
        )
    )
    return (
        points.groupBy("cell")
        .agg(F.min(point).alias("first"), F.max(point).alias("last"), _collect_salts())
        .withColumn("tile", tile)
        .withColumns(
            {
                "previous": lag("last").over(tile_window),
                "following": lead("cell").over(tile_window),
            }
        )
        .filter(is_candidate)
        .withColumn(
            "run",
            last(when(~continues_run, first_point["trip_id"]), ignorenulls=True).over(
                tile_window
            ),
        )
        .select("cell", "salt", "run")
    )


def _build_run_edges(candidates: DataFrame, tolerance: int) -> DataFrame:
    """Build edges between runs that yield the same connected components as the trip-level matches.

    A probe trip matches a target trip in an adjacent cell if the target's offset within its cell is no
    greater than the probe's on each axis, measured in the direction from probe to target. A sweep with a
    running minimum tests this, once across a cell's strips (coarse) and once within each strip (fine),
    which limits each sort to O(sqrt(tolerance)) rows.
    """
    directions = array(
        *[struct(*map(lit, direction)) for direction in _NEIGHBOUR_OFFSETS]
    )
    is_probe = col("seeks")
    is_fine = col("is_fine")
    flag_values = explode(lit([False, True]))
    events = candidates.select(
        "*", inline(directions).alias("pickup_step", "dropoff_step")
    )
    events = events.withColumn("seeks", flag_values).withColumn("is_fine", flag_values)
    target_cell, offsets = col("cell"), {}
    for axis in _AXES:
        step = col(f"{axis}_step")
        target_cell = target_cell.withField(
            axis, col("cell")[axis] + is_probe.cast("bigint") * step * tolerance
        )
        offsets[axis] = step * pmod(axis, lit(tolerance))
    strip = floor_to(offsets["pickup"], math.isqrt(tolerance))
    partition_key = struct(
        target_cell, "pickup_step", "dropoff_step", when(is_fine, strip)
    ).alias("sweep")
    # On ties, targets sort before probes in the fine sweep. In the coarse sweep they sort after probes,
    # because the order within a strip is unknown.
    sort_key = struct(
        when(is_fine, offsets["pickup"]).otherwise(strip), is_probe == is_fine
    ).alias("place")
    dropoff_bound = (
        when(is_probe, F.max(offsets["dropoff"]))
        .otherwise(F.min(offsets["dropoff"]))
        .alias("reach")
    )
    return (
        events.groupBy(partition_key, sort_key, "seeks", "run")
        .agg(dropoff_bound)
        .withColumn(
            "partner",
            F.min(when(~is_probe, struct("reach", "run"))).over(
                running(["sweep"], "place")
            ),
        )
        .filter(is_probe & (col("partner.reach") <= col("reach")))
        .selectExpr("run AS source", "partner.run AS target")
        .filter(col("source") != col("target"))
    )
