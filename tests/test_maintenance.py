"""Check that fact table updates are idempotent and rewrite only the affected date partitions."""

from datetime import date, datetime

import pytest

from tests.comparing import list_data_files, rows
from tests.made_up import (
    CLEAN_ZONES,
    NOON,
    make_correction,
    create_df,
    record,
    make_sources,
    make_zone,
)
from tripmart.models.aggregates import (
    DAILY_METRICS,
    ZONE_PERFORMANCE,
    daily_metrics,
    zone_performance,
)
from tripmart.models.star import FACT, ZONE_DIMENSION
from tripmart.plans.building import build_models
from tripmart.plans.catalog import resolve_model_dependencies
from tripmart.plans.corrections import (
    UNAPPLIED_CORRECTIONS,
    apply_corrections,
    read_corrected_fact,
)
from tripmart.plans.incremental import backfill, merge_trips
from tripmart.plans.refreshing import refresh_daily_metrics, refresh_zone_performance
from tripmart.plans.zone_changes import relabel_fact, revise_zones
from tripmart.sources.tables import IncompleteTableError


def make_record_on_day(day: int, **overrides) -> dict:
    return record(datetime(2023, 3, day, 12), **overrides)


FIRST = make_record_on_day(1, dropoff_location_id="1")
SECOND = make_record_on_day(2)
THIRD = make_record_on_day(3, vendor_id=None)


@pytest.fixture
def built(spark, warehouse):
    """Yield a warehouse with one trip on each of three days.

    Teardown asserts that the first day's partition was not rewritten.
    """
    build_models(
        warehouse,
        make_sources(spark, [FIRST, SECOND, THIRD]),
        resolve_model_dependencies("dim_zones", "agg_daily_trip_metrics"),
    )
    refresh_zone_performance(warehouse)
    first_partition_path = f"{warehouse.table(FACT).path}/pickup_date=2023-03-01"
    files_before = list_data_files(first_partition_path)
    yield warehouse
    assert list_data_files(first_partition_path) == files_before


def get_refreshed_days(warehouse) -> list[int]:
    days = rows(refresh_daily_metrics(warehouse))
    assert rows(warehouse.read(DAILY_METRICS)) == rows(
        daily_metrics(warehouse.read(FACT))
    )
    refresh_zone_performance(warehouse)
    assert rows(warehouse.read(ZONE_PERFORMANCE)) == rows(
        zone_performance(warehouse.read(FACT))
    )
    return [day.day for (day,) in days]


def apply_correction_rows(warehouse, *corrections) -> None:
    apply_corrections(
        warehouse, create_df(warehouse.spark, "trip_corrections", corrections)
    )


def merge(warehouse, *records) -> list[tuple]:
    batch_df = create_df(warehouse.spark, "trip_records", records)
    return rows(
        merge_trips(warehouse, batch_df, warehouse.read(ZONE_DIMENSION)), "merge_action"
    )


def get_trips_after_first_day(warehouse) -> list[tuple]:
    """Return the fare, tip and correction ID of each trip after the first day."""
    fact_df = read_corrected_fact(warehouse).filter("pickup_date > '2023-03-01'")
    return rows(fact_df, "fare_amount", "tip_amount", "correction_id")


def test_merge_is_idempotent_and_changed_days_are_still_refreshed(spark, built):
    resent_records = [
        FIRST | {"tip_amount": 0},
        SECOND | {"fare_amount": 9},
        THIRD | {"fare_amount": -1},
    ]
    batch_df = create_df(
        spark,
        "trip_records",
        [*resent_records, make_record_on_day(4), make_record_on_day(4)],
    )
    changes_df = merge_trips(built, batch_df, built.read(ZONE_DIMENSION))
    assert rows(changes_df, "merge_action", "fare_amount") == [
        ("inserted", 10),
        ("updated", 9),
    ]
    files_before = list_data_files(built.table(FACT).path)
    assert merge_trips(built, batch_df, built.read(ZONE_DIMENSION)).isEmpty()
    assert list_data_files(built.table(FACT).path) == files_before
    assert get_refreshed_days(built) == [2, 4]
    assert get_refreshed_days(built) == []


def test_merge_raises_when_fact_table_is_missing(spark, warehouse):
    with pytest.raises(IncompleteTableError):
        merge_trips(
            warehouse,
            create_df(spark, "trip_records", [FIRST]),
            create_df(spark, "zone_lookup", CLEAN_ZONES),
        )


def test_backfill_overwrites_date_range_including_days_without_trips(spark, built):
    restated_df = create_df(
        spark, "trip_records", [record(datetime(2023, 3, day)) for day in (1, 2, 4)]
    )
    for _ in range(2):
        backfill(
            built,
            restated_df,
            built.read(ZONE_DIMENSION),
            date(2023, 3, 2),
            date(2023, 3, 4),
        )
    assert rows(built.read(FACT), "pickup_datetime") == [
        (FIRST["pickup_datetime"],),
        (datetime(2023, 3, 2),),
    ]
    assert get_refreshed_days(built) == [2, 3]


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_only_latest_correction_applies_regardless_of_arrival_order(
    spark, built, order
):
    older_batch = [
        make_correction(SECOND, 9, fare_cents=0),
        make_correction(THIRD, 8, "void"),
        make_correction(FIRST, 7, "VOID"),
    ]
    newer_batch = [
        make_correction(SECOND, 1, hour=1, tip_cents=500),
        make_correction(THIRD, 2, hour=1, fare_cents=0),
    ]
    newer_batch.append(make_correction(make_record_on_day(9), 3))
    for index in order:
        apply_corrections(
            built,
            create_df(spark, "trip_corrections", (older_batch, newer_batch)[index]),
        )
    assert rows(
        read_corrected_fact(built),
        "correction_id",
        "fare_amount",
        "tip_amount",
        "tip_pct",
    ) == [
        (None, 10, 2, 20),
        (1, 10, 5, 50),
        (2, 0, 2, None),
    ]
    assert rows(built.read(UNAPPLIED_CORRECTIONS), "correction_id", "reason") == [
        (3, "no_trip"),
        (7, "unknown_type"),
    ]


def test_voiding_only_trip_of_day_removes_day_from_metrics(spark, built):
    for _ in range(2):
        apply_corrections(
            built,
            create_df(spark, "trip_corrections", [make_correction(THIRD, 1, "void")]),
        )
    assert built.read(UNAPPLIED_CORRECTIONS).isEmpty()
    assert get_refreshed_days(built) == [3]
    assert built.read(DAILY_METRICS).count() == 2


def test_merging_resent_records_preserves_voids_and_amendments(built):
    apply_correction_rows(
        built,
        make_correction(SECOND, 1, fare_cents=5000),
        make_correction(THIRD, 2, "void"),
    )
    assert merge(built, SECOND, THIRD, SECOND | {"fare_amount": 20}) == []
    assert get_trips_after_first_day(built) == [(50, 2, 1)]

    lower_fare_records = [
        trip | {"fare_amount": 9, "tip_amount": 1} for trip in (SECOND, THIRD)
    ]
    assert (
        merge(built, *lower_fare_records) == [("updated",)] * 2
        and merge(built, *lower_fare_records) == []
    )
    assert get_trips_after_first_day(built) == [(50, 1, 1)]
    apply_correction_rows(
        built,
        make_correction(SECOND, 3, hour=1, tip_cents=300),
        make_correction(THIRD, 4, hour=1),
    )
    assert get_trips_after_first_day(built) == [(9, 1, 4), (9, 3, 3)]


def test_pending_correction_applies_to_late_arriving_trip(built):
    apply_correction_rows(
        built,
        make_correction(make_record_on_day(4), 1, fare_cents=500),
        make_correction(make_record_on_day(5), 2, "void"),
    )
    assert (
        merge(built, make_record_on_day(4), make_record_on_day(5))
        == [("inserted",)] * 2
    )
    assert get_trips_after_first_day(built) == [(5, 2, 1), (10, 2, None), (10, 2, None)]
    assert built.read(UNAPPLIED_CORRECTIONS).isEmpty()


def test_backfill_preserves_corrections_and_merged_trips(spark, built):
    def run_backfill(records, merged=()):
        source_df, merged_df = (
            create_df(spark, "trip_records", batch) for batch in (records, merged)
        )
        backfill(
            built,
            source_df,
            built.read(ZONE_DIMENSION),
            date(2023, 3, 2),
            date(2023, 3, 5),
            [merged_df],
        )

    apply_correction_rows(
        built,
        make_correction(SECOND, 1, fare_cents=5000),
        make_correction(THIRD, 2, "void"),
    )
    run_backfill(
        [SECOND, THIRD], merged=[SECOND | {"tip_amount": 0}, make_record_on_day(4)]
    )
    assert get_trips_after_first_day(built) == [(10, 2, None), (50, 2, 1)]

    run_backfill([THIRD])
    apply_correction_rows(built, make_correction(SECOND, 3, hour=1, fare_cents=700))
    assert get_trips_after_first_day(built) == []
    assert merge(built, SECOND) == [("inserted",)] and get_trips_after_first_day(
        built
    ) == [(7, 2, 3)]


def test_revised_zone_labels_persist_after_later_correction(spark, built):
    apply_corrections(
        built,
        create_df(spark, "trip_corrections", [make_correction(SECOND, 1, "void")]),
    )
    revisions_df = create_df(
        spark,
        "zone_revisions",
        [make_zone("2", "Old Field", None, revision_id=1, revised_at=NOON)],
    )
    assert rows(revise_zones(built, revisions_df)) == [
        ("2", "Old Field", None, False, "updated")
    ]
    assert rows(relabel_fact(built), "pickup_changed", "dropoff_changed") == [
        (False, True)
    ]
    apply_corrections(
        built, create_df(spark, "trip_corrections", [make_correction(SECOND, 2)])
    )
    assert rows(built.read(FACT), "dropoff_zone_name") == [
        ("Harbour",),
        ("Old Field",),
        ("Old Field",),
    ]
    assert revise_zones(built, revisions_df).isEmpty() and relabel_fact(built).isEmpty()
    assert get_refreshed_days(built) == [2, 3]


def test_full_rebuild_discards_previous_corrections(spark, warehouse):
    build_models(
        warehouse, make_sources(spark, [FIRST]), resolve_model_dependencies("fct_trips")
    )
    apply_corrections(
        warehouse,
        create_df(spark, "trip_corrections", [make_correction(FIRST, 1, fare_cents=1)]),
    )
    build_models(
        warehouse, make_sources(spark, [FIRST]), resolve_model_dependencies("fct_trips")
    )
    assert rows(read_corrected_fact(warehouse), "fare_amount", "correction_id") == [
        (10, None)
    ]
