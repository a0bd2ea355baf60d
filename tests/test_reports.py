"""Edge-case tests for each report, using a few synthetic trips and hand-calculated expected results."""

from datetime import date, datetime, timedelta

from tests.made_up import NOON, record, make_zone
from tripmart.fleet import queries as fleet
from tripmart.plans.queries import dim_zones_history
from tripmart.reports import queries

MIDNIGHT = datetime(2023, 3, 16)


def test_borough_flows_report_unknown_zone_as_separate_destination(answer):
    records = [record(passenger_count=3), record(dropoff_location_id="9")]
    assert answer(queries.star_join_borough_flows, "", records) == [
        ("Manhattan", False, None, None, 1, 1, 12, 0.5),
        ("Manhattan", False, "Queens", True, 1, 3, 12, 0.5),
    ]


def test_revenue_cube_distinguishes_null_dimension_from_subtotal(answer):
    records = [record(), record(pickup_location_id="9")]
    actual = answer(
        queries.revenue_cube, "rolled_up pickup_borough trips pickup_zones", records
    )
    assert len(actual) == 24 and {
        (11, None, 1, 1),
        (11, "Manhattan", 1, 1),
        (15, None, 2, 2),
    } < set(actual)


def test_leaderboard_requires_twenty_trips_and_non_null_score(answer):
    zones = {"9": (20, "1"), "10": (20, "2"), "8": (19, "1")}
    records = [
        record(
            NOON + timedelta(hours=hour),
            pickup_location_id=origin,
            payment_type=payment_type,
        )
        for origin, (trip_count, payment_type) in zones.items()
        for hour in range(trip_count)
    ]
    expected = [
        ("revenue", 1, "10"),
        ("revenue", 2, "9"),
        ("speed", 1, "10"),
        ("speed", 2, "9"),
        ("tips", 1, "9"),
    ]
    assert answer(queries.zone_leaderboards, "board place zone_id", records) == expected


def test_monthly_growth_ranks_ties_equally_and_compares_only_consecutive_months(answer):
    totals = {("1", 1): 10, ("2", 1): 10, ("2", 2): 5, ("3", 2): 6, ("1", 3): 10}
    records = [
        record(datetime(2023, m, 1), pickup_location_id=z, total_amount=paid)
        for (z, m), paid in totals.items()
    ]
    actual = answer(
        queries.zone_monthly_growth,
        "zone_id month_start revenue_rank vs_last_month rank_gain",
        records,
    )
    assert [row[2:] for row in actual] == [(1, None, None)] * 3 + [
        (2, 0.5, -1),
        (1, None, None),
    ]


def test_revenue_share_denominator_includes_routes_outside_top_k(answer):
    records = [
        record(dropoff_location_id=str(destination)) for destination in range(5, 13)
    ]
    actual = answer(
        queries.top_routes_per_borough,
        "place dropoff_location_id revenue_share",
        records,
    )
    assert actual == [
        (rank, destination, 0.125)
        for rank, destination in enumerate(["10", "11", "12", "5", "6"], 1)
    ]


def test_zone_revision_effective_timestamp_is_inclusive(answer):
    moves = [make_zone("1", "Harbour", "Bronx", revision_id=1, revised_at=NOON)]
    records = [record(NOON - timedelta(microseconds=1)), record(), record(minutes=5)]
    actual = answer(
        queries.revenue_by_borough_as_of,
        "borough_then borough_now trips",
        records,
        zone_revisions=moves,
    )
    assert actual == [("Bronx", "Bronx", 2), ("Manhattan", "Bronx", 1)]


def test_zone_history_adds_version_only_on_change_and_breaks_ties_by_highest_revision_id(
    answer,
):
    changes = [(1, 9, "Harbour"), (2, 8, "Pier"), (2, 7, "Dock"), (3, 1, "Harbour")]
    revisions = [
        make_zone(
            "1",
            name,
            "Manhattan",
            revision_id=revision_id,
            revised_at=datetime(2023, month, 1),
        )
        for month, revision_id, name in changes
    ]
    assert answer(
        dim_zones_history,
        "zone_id version_no zone_name valid_to",
        zone_revisions=revisions,
    ) == [
        ("1", 1, "Harbour", datetime(2023, 2, 1)),
        ("1", 2, "Pier", datetime(2023, 3, 1)),
        ("1", 3, "Harbour", None),
        ("2", 1, "JFK Airport", None),
    ]


def test_payment_pivot_includes_payment_types_without_trips(answer):
    records = [
        record(minutes=minutes, payment_type=code)
        for minutes, code in enumerate(["2", "5", "7", None], 1)
    ]
    assert answer(queries.payment_mix_pivot, "", records) == [
        (2023, 3, "Manhattan", 0, 1, 0, 0, 1, 0, 2, 4, 0)
    ]


def test_lowest_and_highest_tip_bands_are_unbounded(answer):
    records = [
        record(minutes=n, tip_amount=tip)
        for n, tip in enumerate([-3, 0, 0.49, 0.5, 30, None], 1)
    ]
    actual = answer(
        queries.tip_rate_distribution,
        "band_start trips untipped cumulative_share",
        records,
    )
    assert actual == [(-5, 1, 0, 0.2), (0, 2, 1, 0.6), (5, 1, 0, 0.8), (50, 1, 0, 1)]


def test_calendar_trends_fill_missing_dates_and_reset_year_to_date_total(answer):
    records = [
        record(datetime(2022, 6, 1)),
        record(datetime(2023, 5, 31), total_amount=5),
    ]
    actual = [row[1:] for row in answer(queries.daily_calendar_trends, "", records)]
    assert len(actual) == 365 and actual[-1] == (1, 5, 1 / 7, 5, 1)
    assert actual[5:8] == [
        (0, 0, None, 12, None),
        (0, 0, 1 / 7, 12, None),
        (0, 0, 0, 12, None),
    ]


def test_peak_demand_tie_is_broken_by_earlier_day_of_week(answer):
    records = [
        record(pickup, minutes)
        for pickup in (NOON, datetime(2023, 3, 19, 23))
        for minutes in (10, 20)
    ]
    actual = answer(
        queries.hourly_demand_profile,
        "trips pickup_day_of_week median_speed_mph is_peak",
        records,
    )
    assert len(actual) == 168 and actual[-3:] == [
        (0, 7, None, False),
        (2, 1, 9, True),
        (2, 4, 9, False),
    ]


def test_percentiles_are_not_interpolated_and_rush_hour_end_is_exclusive(answer):
    durations = {(15, 9, 59): 40, (15, 16, 0): 20, (15, 10, 0): 10, (18, 8, 0): 30}
    records = [
        record(datetime(2023, 3, *pickup_time), minutes)
        for pickup_time, minutes in durations.items()
    ]
    assert answer(queries.route_travel_times, "", records) == [
        ("1", "2", 4, 20, 40, 40, 10, 1.5)
    ]


def test_trip_within_airport_counts_in_both_directions(answer):
    records = [record(), record(minutes=15, pickup_location_id="2")]
    records += [record(dropoff_location_id=zone_id) for zone_id in "19"]
    actual = answer(
        queries.airport_trip_report,
        "direction trips median_minutes month_share",
        records,
    )
    assert actual == [("from", 1, 15, 0.25), ("to", 2, 12.5, 0.5)]


def test_stratum_sample_size_is_rounded_up(answer):
    sizes = {"1": 100, "2": 101, "9": 1}
    records = [
        record(minutes=1 + n, pickup_location_id=origin)
        for origin, size in sizes.items()
        for n in range(size)
    ]
    actual = answer(
        queries.stratified_trip_sample, "pickup_borough sample_weight", records
    )
    assert actual == [(None, 1), ("Manhattan", 100), ("Queens", 50.5), ("Queens", 50.5)]


def test_zone_balance_resets_at_midnight(answer):
    records = [record(), record(MIDNIGHT - timedelta(minutes=10))]
    actual = answer(
        fleet.zone_hourly_net_flow, "location_id hour_start day_balance", records
    )
    assert actual == [
        ("1", NOON, -1),
        ("1", NOON.replace(hour=23), -2),
        ("2", NOON, 1),
        ("2", MIDNIGHT, 1),
    ]


def test_back_to_back_trips_are_not_concurrent(answer):
    records = [
        record(NOON, 30),
        record(NOON + timedelta(minutes=30), 30),
        record(MIDNIGHT - timedelta(minutes=15), 60),
    ]
    expected = [
        (date(2023, 3, 15), 1, NOON, 1.25),
        (date(2023, 3, 16), 1, MIDNIGHT, 0.75),
    ]
    assert answer(fleet.peak_concurrent_trips, "", records) == expected


def test_wait_of_exactly_two_hours_counts_as_served(answer):
    departure = record(
        NOON + timedelta(minutes=130), pickup_location_id="2", dropoff_location_id="3"
    )
    records = [record(), record(NOON - timedelta(microseconds=1)), departure]
    assert answer(fleet.next_pickup_wait, "", records) == [
        ("2", 12, 2, 1, 7200),
        ("3", 14, 1, 0, None),
    ]
