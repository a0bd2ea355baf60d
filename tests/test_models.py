"""Test the data models on handcrafted records and check their Spark physical plans."""

import hashlib
import re
from datetime import date, datetime, timedelta

from tests.comparing import parametrize_folders, get_physical_plan, rows
from tests.made_up import CLEAN_ZONES, NOON, create_df, record, make_zone
from tripmart.models.aggregates import daily_metrics, zone_performance
from tripmart.models.staging import stage_trips, stage_zones
from tripmart.models.star import build_fact_rows, zone_dimension
from tripmart.plans import queries
from tripmart.reports.queries import fact_slice_report


def build_fact_df(spark, records):
    return build_fact_rows(
        create_df(spark, "trip_records", records),
        create_df(spark, "zone_lookup", CLEAN_ZONES),
    )


def test_staging_keeps_trips_lasting_1_to_299_minutes(spark):
    records = [
        record(minutes=seconds / 60) for seconds in (-60, 0, 59, 60, 17_999, 18_000)
    ]
    assert rows(
        stage_trips(create_df(spark, "trip_records", records)), "trip_duration_minutes"
    ) == [(1,), (299,)]


def test_deduplication_keeps_record_with_lowest_valid_fare(spark):
    records = [record(fare_amount=-9), record(fare_amount=5, passenger_count=None)]
    records += [
        record(fare_amount=fare, tip_amount=tip)
        for fare, tip in ((12, 0), (9, 4), (9, 3))
    ]
    assert rows(
        stage_trips(create_df(spark, "trip_records", records)),
        "fare_amount",
        "tip_amount",
    ) == [(9, 3)]


def test_fact_row_has_dimension_labels_and_derived_columns(spark):
    sunday = datetime(2023, 3, 12, 2, 30, 0, 120_000)
    trip = record(
        sunday,
        7.5,
        vendor_id=None,
        dropoff_location_id="02",
        fare_amount=8,
        tip_amount=0.01,
        rate_code="7",
    )
    (row,) = build_fact_df(spark, [trip]).collect()
    natural_key = "_null_-2023-03-12 02:30:00.12+00-2023-03-12 02:37:30.12+00-1-02"
    assert row.trip_id == hashlib.md5(natural_key.encode()).hexdigest()
    assert (row.pickup_zone_name, row.pickup_borough, row.dropoff_zone_name) == (
        "Harbour",
        "Manhattan",
        None,
    )
    assert (row.payment_type_name, row.rate_code_name) == ("Credit card", None)
    assert (row.trip_duration_minutes, row.avg_speed_mph, row.tip_pct) == (
        7,
        120 / 7,
        0.13,
    )
    assert (row.pickup_date, row.pickup_hour, row.pickup_day_of_week) == (
        date(2023, 3, 12),
        2,
        1,
    )


def test_aggregates_ignore_null_tips_and_count_unmatched_dropoff_zones(spark):
    cash_fields = {"payment_type": "2", "tip_amount": None, "dropoff_location_id": "9"}
    fact_df = build_fact_df(
        spark,
        [
            record(minutes=5, **cash_fields),
            record(total_amount=12.01, **cash_fields),
            record(NOON + timedelta(1)),
        ],
    )
    daily_rows = rows(
        daily_metrics(fact_df),
        "pickup_date",
        "avg_fare_per_trip",
        "total_tips",
        "avg_tip_pct",
        "cash_trips",
    )
    assert daily_rows == [
        (date(2023, 3, 15), 12.01, None, None, 2),
        (date(2023, 3, 16), 12, 2, 20, 0),
    ]
    zone_rows = rows(
        zone_performance(fact_df),
        "revenue_per_mile",
        "avg_speed_mph",
        "avg_tip_pct",
        "top_dropoff_borough",
    )
    assert zone_rows == [(6, 16, 20, None)]


def test_mean_of_repeating_decimals_rounds_half_up(spark):
    records = [
        record(minutes=180, trip_distance=1),
        record(minutes=90, trip_distance=0.25),
    ]  # 1/3 and 1/6 mph
    assert rows(daily_metrics(build_fact_df(spark, records)), "avg_speed_mph") == [
        (0.3,)
    ]


def test_airport_flag_requires_exact_name_match(spark):
    names = ["LaGuardia Airport", "jfk airport", "JFK Airport ", None]
    zones_df = create_df(
        spark,
        "zone_lookup",
        [make_zone(str(i), name, "Queens") for i, name in enumerate(names)],
    )
    assert [row[-1] for row in rows(zone_dimension(stage_zones(zones_df)))] == [
        True,
        False,
        False,
        False,
    ]


def test_aggregates_are_sorted(spark, awkward):
    days = [
        row.pickup_date
        for row in queries.agg_daily_trip_metrics(spark, awkward).collect()
    ]
    revenues = [
        row.total_revenue
        for row in queries.agg_zone_performance(spark, awkward).collect()
    ]
    assert days == sorted(days) and revenues == sorted(revenues, reverse=True)


@parametrize_folders("sf0.001")
def test_enrichment_pushes_down_filters_and_shuffles_trips_once(spark, folder):
    plan = get_physical_plan(queries.trips_enriched(spark, folder))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert [key for key in shuffle_keys if key != "zone_id"] == ["pickup_datetime"]
    assert "partial_min" in plan and plan.count("BroadcastHashJoin") == 2
    assert "GreaterThan(fare_amount,0.00)" in plan
    assert "airport_fee" not in plan and "zone_geom" not in plan


def test_fact_slice_uses_partition_pruning_and_predicate_pushdown(spark, awkward):
    plan = get_physical_plan(fact_slice_report(spark, awkward))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2023-07-01[^]]*< 2023-10-01", plan)
    assert (
        "EqualTo(pickup_borough,Queens)" in plan
        and "EqualTo(payment_type_name,Credit card)" in plan
    )
