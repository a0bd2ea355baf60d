"""Tests for how much data the jobs shuffle and write to disk. All trips are synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, xxhash64

from tests.comparing import assert_same_rows, list_data_files, rows, run_sql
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
from tripmart.definitions import load_definition
from tripmart.fleet.sizing import compute_min_fleet_size
from tripmart.models.layers import Layers
from tripmart.models.star import FACT, build_fact_rows
from tripmart.operators import sieves
from tripmart.plans import queries
from tripmart.plans.building import build_models
from tripmart.plans.catalog import resolve_model_dependencies
from tripmart.plans.channels import channel_fact
from tripmart.plans.corrections import apply_corrections, read_corrected_fact
from tripmart.plans.incremental import merge_trips
from tripmart.plans.zone_changes import relabel_fact, revise_zones
from tripmart.quality import near_duplicates
from tripmart.session import session_settings
from tripmart.sources.schemas import TRIP_KEY_BY_TIME

TRIPS = [
    record(NOON + timedelta(seconds=50 * i), fare_amount=10 + i / 100)
    for i in range(3000)
]


@pytest.fixture
def dealt_columns(monkeypatch) -> set[str]:
    """Capture the names of the columns that are shuffled to cluster a test's writes."""
    shuffled_columns = set()
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "RepartitionByExpression":
            shuffled_columns.update(node.schema().fieldNames())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def record_and_write(writer, *args):
        visit(writer._df._jdf.queryExecution().optimizedPlan())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffled_columns


@pytest.fixture
def always_sieving(monkeypatch) -> None:
    """Force Bloom filtering even for small test inputs."""
    monkeypatch.setattr(sieves, "SIEVED_BYTES", 0)


@pytest.fixture
def joined_trips(spark, monkeypatch, always_sieving) -> list[int]:
    """Capture the row count of each join input that reads from the stored fact table."""
    counts, df_class = [], type(spark.range(0))
    original_join = df_class.join

    def count_and_join(left, right, *args):
        counts.extend(
            side.count()
            for side in (left, right)
            if any("fct_trips" in path for path in side.inputFiles())
        )
        return original_join(left, right, *args)

    monkeypatch.setattr(df_class, "join", count_and_join)
    return counts


@pytest.fixture
def grouped_records(spark, monkeypatch, always_sieving) -> list[int]:
    """Capture the input row count of each groupBy on the trip key."""
    counts, df_class = [], type(spark.range(0))
    original_group_by = df_class.groupBy

    def count_and_group(df, *keys):
        if tuple(map(str, keys)) == TRIP_KEY_BY_TIME:
            counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", count_and_group)
    return counts


def test_fact_is_shuffled_without_generated_columns_and_compressed_with_zstd(
    spark, warehouse, dealt_columns
):
    model_dfs = build_models(
        warehouse,
        make_sources(spark, TRIPS[:50]),
        resolve_model_dependencies("fct_trips"),
    )
    assert "fare_amount" in dealt_columns and not dealt_columns & {
        "trip_id",
        "avg_speed_mph",
        "tip_pct",
    }
    assert rows(model_dfs["fct_trips"]) == rows(
        model_dfs["trips_enriched"], *FACT.columns
    )
    files = list_data_files(warehouse.table(FACT).path)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


@pytest.mark.parametrize(
    ("held", "expected", "most_others"),
    [(5000, 5000, 500), (2, 10**5, 0), (20_000, 0, 30_000)],
)
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, held, expected, most_others
):
    might_contain = sieves.build_bloom_filter(
        spark.range(held).select(xxhash64("id").alias("hash")), expected
    )
    matched_ids = {
        row_id
        for (row_id,) in spark.range(50_000)
        .filter(might_contain(xxhash64("id")))
        .collect()
    }
    assert matched_ids >= set(range(held)) and len(matched_ids) <= held + most_others


def test_corrections_join_only_candidate_trips(spark, warehouse, joined_trips):
    build_models(
        warehouse, make_sources(spark, TRIPS), resolve_model_dependencies("fct_trips")
    )
    corrections = [
        make_correction(TRIPS[0], 1, fare_cents=1),
        make_correction(TRIPS[-1], 2, "void"),
    ]
    apply_corrections(warehouse, create_df(spark, "trip_corrections", corrections))
    fact_rows = rows(read_corrected_fact(warehouse), "fare_amount", "correction_id")
    assert len(fact_rows) == len(TRIPS) - 1 and fact_rows[:2] == [
        (0.01, 1),
        (10.01, None),
    ]
    assert max(joined_trips) < 30


def test_bloom_filtered_update_matches_reference_sql(spark, awkward, always_sieving):
    assert_same_rows(
        queries.update_all_marts(spark, awkward),
        run_sql(load_definition("update_all_marts"), awkward),
    )


def test_near_duplicate_search_filters_isolated_trips_before_grid_bucketing(
    spark, monkeypatch
):
    input_counts = []
    original_candidate_cells = near_duplicates._candidate_cells

    def count_and_find_cells(points, tolerance):
        input_counts.append(points.count())
        return original_candidate_cells(points, tolerance)

    monkeypatch.setattr(near_duplicates, "_candidate_cells", count_and_find_cells)
    duplicates = [
        record(NOON + timedelta(seconds=gap), fare_amount=5, vendor_id=None)
        for gap in (-10, 0)
    ]
    fact_df = build_fact_rows(
        create_df(spark, "trip_records", TRIPS + duplicates),
        create_df(spark, "zone_lookup", CLEAN_ZONES),
    )
    assert rows(near_duplicates.find_near_duplicates(fact_df), "cluster_size") == [
        (2,),
        (2,),
    ]
    assert max(input_counts) < 30


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_build_groups_only_duplicates_and_joins_broadcast_zones_after_shuffle(
    spark, warehouse, grouped_records, dealt_columns, broadcast_limit
):
    duplicates = [record(vendor_id=None, fare_amount=fare) for fare in (7, 5, 5, -1)]
    sources = make_sources(spark, TRIPS + duplicates)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        build_models(warehouse, sources, resolve_model_dependencies("fct_trips"))
    assert 3 <= max(grouped_records) < 30
    assert ("dropoff_zone_name" in dealt_columns) == (broadcast_limit == "-1")
    assert rows(warehouse.read(FACT)) == rows(
        build_fact_rows(sources["raw_trips"], sources["raw_zones"])
    )


def test_only_duplicate_trips_are_grouped_across_channels(spark, grouped_records):
    records_df = create_df(spark, "trip_records", TRIPS).withColumn(
        "channel", lit("records")
    )
    feed_df = create_df(
        spark, "trip_records", [TRIPS[0], TRIPS[1] | {"fare_amount": 5}]
    ).withColumn("channel", lit("feed"))
    fact_df = channel_fact(
        feed_df.union(records_df), create_df(spark, "zone_lookup", CLEAN_ZONES)
    )
    actual = rows(fact_df, "fare_amount", "channel", "valid_rows")
    assert len(actual) == len(TRIPS) and actual[:3] == [
        (5, "feed", 2),
        (10, "records", 2),
        (10.02, "records", 1),
    ]
    assert 4 <= max(grouped_records) < 30


def test_single_file_partitions_are_relabelled_and_sorted_without_shuffle(
    spark, warehouse, dealt_columns
):
    records = [
        trip | {"pickup_location_id": "12"[i % 2]} for i, trip in enumerate(TRIPS)
    ]
    build_models(
        warehouse,
        make_sources(spark, records),
        resolve_model_dependencies("dim_zones", "fct_trips"),
    )
    fact_table = warehouse.table(FACT)

    def relabel_and_verify(borough: str, revision_id: int, expected_count: int):
        revision = make_zone(
            "2", "Moved", borough, revision_id=revision_id, revised_at=NOON
        )
        revise_zones(warehouse, create_df(spark, "zone_revisions", [revision]))
        dealt_columns.clear()
        relabel_fact(warehouse)
        file_boroughs = [
            pq.read_table(path)["pickup_borough"].to_pylist()
            for path in list_data_files(fact_table.path)
        ]
        assert len(file_boroughs) == 3 and all(
            boroughs == sorted(boroughs) for boroughs in file_boroughs
        )
        assert rows(fact_table.read().groupBy("pickup_borough").count()) == [
            (borough, expected_count),
            ("Manhattan", 1500),
        ]

    relabel_and_verify("Bronx", 1, expected_count=1500)
    assert not dealt_columns
    late_sources = make_sources(spark, [record(pickup_location_id="2")])
    fact_table.append(
        build_fact_rows(late_sources["raw_trips"], late_sources["raw_zones"])
    )
    relabel_and_verify("EWR", 2, expected_count=1501)


def test_fleet_sizing_parallelism_scales_with_trip_count(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def measure_max_stage_tasks(trip_count: int) -> int:
        fact_df = Layers(
            spark,
            write_upstream(tmp_path / str(trip_count), trip_records=TRIPS[:trip_count]),
        ).fact()
        sc.setLocalProperty("spark.jobGroup.id", f"fleet-{trip_count}")
        try:
            assert (
                sum(
                    cabs
                    for (cabs,) in rows(
                        compute_min_fleet_size(fact_df, task_bytes=4096), "cabs"
                    )
                )
                == trip_count
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(f"fleet-{trip_count}"))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert measure_max_stage_tasks(3000) > 2 * measure_max_stage_tasks(500)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_merge_joins_only_stored_trips_that_may_match_batch(
    spark, warehouse, joined_trips
):
    model_dfs = build_models(
        warehouse, make_sources(spark, TRIPS), resolve_model_dependencies("fct_trips")
    )
    batch_df = create_df(
        spark,
        "trip_records",
        [TRIPS[0] | {"fare_amount": 5}, TRIPS[1], record(minutes=11, fare_amount=6)],
    )
    changes_df = merge_trips(warehouse, batch_df, model_dfs["stg_zones"])
    assert rows(changes_df, "fare_amount", "merge_action") == [
        (5, "updated"),
        (6, "inserted"),
    ]
    fares = rows(warehouse.read(FACT), "fare_amount")
    assert len(fares) == len(TRIPS) + 1 and fares[:3] == [(5,), (6,), (10.01,)]
    assert max(joined_trips) < 30
