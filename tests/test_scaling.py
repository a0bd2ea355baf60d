"""Tests for cluster-scale behaviour: data skipping, shuffle avoidance when labelling rows, and data skew."""

import itertools
import random
import re
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tests.comparing import (
    list_data_files,
    get_physical_plan,
    rows,
    small_partition_config,
)
from tests.made_up import (
    CLEAN_ZONES,
    NOON,
    make_correction,
    create_df,
    record,
    make_sources,
    write_upstream,
    make_zone,
)
from tripmart.models.codes import BOROUGHS
from tripmart.models.star import FACT, ZONE_DIMENSION, build_fact_rows
from tripmart.plans import queries
from tripmart.plans.building import build_models
from tripmart.plans.catalog import resolve_model_dependencies
from tripmart.plans.corrections import apply_corrections
from tripmart.plans.incremental import merge_trips
from tripmart.plans.zone_changes import relabel_fact, revise_zones
from tripmart.quality.near_duplicates import find_near_duplicates
from tripmart.quality.staging_audits import match_reversals
from tripmart.session import session_settings
from tripmart.streaming.monitors import ReversalMonitor, match_reversals_to_charges

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_unpruned_files(table_path: str, **filters: str) -> int:
    """Count the files that Parquet min/max statistics cannot prune for the given equality filters."""

    def may_match(group) -> bool:
        stats = {
            group.column(i).path_in_schema: group.column(i).statistics
            for i in range(group.num_columns)
        }
        return all(
            stats[name].min <= value <= stats[name].max
            for name, value in filters.items()
        )

    return sum(
        may_match(pq.read_metadata(path).row_group(0))
        for path in list_data_files(table_path)
    )


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the FileScan nodes of a physical plan that have an Exchange ancestor."""
    scans, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth] + [(depth, line)]
        if "FileScan" in line and any("Exchange" in text for _, text in ancestors):
            scans.append(line)
    return scans


def test_borough_and_payment_filters_prune_most_files_before_and_after_updates(
    spark, warehouse
):
    rng = random.Random(0)
    zones = [make_zone(borough, "Somewhere", borough) for borough in BOROUGHS]
    origins = rng.choices([*BOROUGHS, *["Manhattan"] * 4], k=4000)
    records = [
        record(
            NOON + timedelta(seconds=i),
            pickup_location_id=origin,
            payment_type=rng.choice("1112"),
        )
        for i, origin in enumerate(origins)
    ]
    revisions = create_df(
        spark,
        "zone_revisions",
        [make_zone("EWR", "Moved", "Queens", revision_id=1, revised_at=NOON)],
    )

    def assert_clustered():
        path = warehouse.table(FACT).path
        assert count_unpruned_files(path) == 16
        assert (
            count_unpruned_files(
                path, pickup_borough="Queens", payment_type_name="Cash"
            )
            <= 4
        )
        assert (
            count_unpruned_files(
                path, pickup_borough="Manhattan", payment_type_name="Credit card"
            )
            >= 5
        )

    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "16", **small_partition_config("1k")}
    ):
        build_models(
            warehouse,
            make_sources(spark, records[100:], zones),
            resolve_model_dependencies("dim_zones", "fct_trips"),
        )
        assert_clustered()
        merge_trips(
            warehouse,
            create_df(spark, "trip_records", records[:100]),
            warehouse.read(ZONE_DIMENSION),
        )
        assert_clustered()
        apply_corrections(
            warehouse,
            create_df(
                spark, "trip_corrections", [make_correction(records[0], 1, "void")]
            ),
        )
        assert_clustered()
        revise_zones(warehouse, revisions)
        relabel_fact(warehouse)
        assert_clustered()


def test_labelling_shuffles_only_affected_partitions(spark, tmp_path):
    records = [record(NOON + timedelta(days=day)) for day in range(3)]
    lower_fare_trip = records[1] | {"feed_id": 1, "received_at": NOON, "fare_amount": 5}
    changes = {
        "trip_feed": [lower_fare_trip],
        "trip_corrections": [make_correction(records[1], 1)],
    }
    data_dir = write_upstream(tmp_path, trip_records=records, **changes)
    with session_settings(spark, NO_BROADCAST_CONFIG):
        for query in (queries.fct_merge_late_trips, queries.fct_apply_corrections):
            (scan,) = [
                scan
                for scan in find_shuffled_scans(
                    get_physical_plan(query(spark, data_dir))
                )
                if "fct_trips" in scan
            ]
            assert re.search(
                r"PartitionFilters: \[\(concat[^]]* = pickup_date=2023-03-16\)\]", scan
            )


def test_duplicates_are_aggregated_before_reversal_join(spark, written_plans):
    records = (
        [record()] * 300
        + [record(total_amount=-12)] * 2
        + [record(minutes=11 + n / 9) for n in range(700)]
    )
    with session_settings(spark, NO_BROADCAST_CONFIG):
        matched_df = match_reversals(create_df(spark, "trip_records", records))
        assert [row[5:] for row in rows(matched_df)] == [(12, 2, 300, 0, True)]
    operators = re.findall(r"Join|partial_|Exchange|LocalTableScan", written_plans[-1])
    assert (
        operators[: operators.index("LocalTableScan")][-2:] == ["partial_"] * 2
        and operators[0] == "Join"
    )


def test_reversal_join_spreads_skewed_key_across_tasks(spark, warehouse):
    trips = (
        [record()] * 280
        + [record(total_amount=-12)] * 20
        + [record(minutes=11 + n / 9) for n in range(700)]
    )
    feed_df = create_df(
        spark,
        "trip_feed",
        [trip | {"feed_id": n, "received_at": NOON} for n, trip in enumerate(trips)],
    )
    payments_df = ReversalMonitor(warehouse).transform(feed_df)
    with session_settings(spark, NO_BROADCAST_CONFIG):
        partition_counts_df = (
            match_reversals_to_charges(payments_df, payments_df)
            .groupBy(spark_partition_id())
            .count()
        )
        counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 280 * 20 and max(counts) < sum(counts) / 2


def test_near_duplicate_clusters_match_brute_force_for_dense_cells_at_microsecond_precision(
    spark, written_plans
):
    rng, offsets = random.Random(0), set()
    while len(offsets) < 400:
        offsets.add((rng.randrange(10**7), rng.randrange(10**7)))
    # Add pairs of adjacent cells where only one of several trip pairs is just inside or just outside the tolerance.
    for i, (pickup_gap, dropoff_gap, sign) in enumerate(
        itertools.product((-9000, -1, 0, 1), (-1, 0, 1), (1, -1))
    ):
        start = (i + 1) * 60 * 10**6 + 5 * 10**6
        tolerance = 10**7
        offsets |= {
            (start, start),
            (start + tolerance + pickup_gap, start + sign * (tolerance + dropoff_gap)),
        }
        offsets |= {
            (start + 10**6, start - sign * 10**6),
            (start + tolerance - 10**6, start + sign * (tolerance + 10**6)),
        }
    while len(offsets) < 1300:
        offsets.add((rng.randrange(-6 * 10**8, 0), rng.randrange(-6 * 10**8, 0)))
    times = [
        (NOON + timedelta(microseconds=a), NOON + timedelta(hours=1, microseconds=b))
        for a, b in sorted(offsets)
    ]
    records_df = create_df(
        spark,
        "trip_records",
        [record(pickup, dropoff_datetime=dropoff) for pickup, dropoff in times],
    )
    fact_df = build_fact_rows(records_df, create_df(spark, "zone_lookup", CLEAN_ZONES))
    ids = [
        row[-1]
        for row in rows(fact_df, "pickup_datetime", "dropoff_datetime", "trip_id")
    ]

    points, labels = np.array(sorted(offsets)), np.arange(len(offsets))
    adjacency = (np.abs(points[:, None] - points) <= 10**7).all(axis=2)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(offsets)).min(axis=1)
    ):
        labels = next_labels
    sizes = np.bincount(labels)[labels]
    expected = sorted(
        (trip_id, ids[label], size)
        for trip_id, label, size in zip(ids, labels, sizes)
        if size > 1
    )
    with session_settings(spark, NO_BROADCAST_CONFIG):
        assert rows(find_near_duplicates(fact_df)) == expected
    window_plans = [plan for plan in written_plans if "Window" in plan]
    assert window_plans and all(
        "partial_" in plan.rpartition("Window")[2] for plan in window_plans
    )
