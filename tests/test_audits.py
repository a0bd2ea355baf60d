"""Boundary tests for each audit query, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.made_up import NOON, record, make_zone
from tripmart.quality import queries

MARCH, IDES = date(2023, 3, 1), NOON.date()


def test_scorecard_counts_record_under_every_failed_rule(answer):
    multi_failure_trip = record(fare_amount=0, passenger_count=None)
    late_trip = record(datetime(2023, 2, 28, 23, 59))
    columns = "records invalid_rows bad_fare_rows bad_passengers_rows bad_total_rows duplicate_rows misfiled_rows"
    records = [
        record(),
        record(),
        multi_failure_trip,
        late_trip,
        record(vendor_id=None, minutes=0),
    ]
    assert answer(
        queries.vendor_scorecard, f"vendor_id {columns} kept_share", records
    ) == [
        (None, 1, 1, 0, 0, 0, 0, 0, 0),
        ("1", 4, 1, 1, 1, 0, 1, 1, 0.5),
    ]


def test_net_revenue_reverses_only_retained_charges_at_most_once(answer):
    reversed_twice = [record(), record(total_amount=-12), record(total_amount=-12)]
    reversed_duplicate = [
        record(minutes=5, fare_amount=total, total_amount=total) for total in (7, 8, -8)
    ]
    assert answer(
        queries.daily_net_revenue, "", reversed_twice + reversed_duplicate
    ) == [(IDES, 2, 1, 19, 12, 7)]


def test_charge_matches_one_reversal_with_exact_amount(answer):
    records = [
        record(vendor_id=None, total_amount=total)
        for total in (12, -12, -12, -12.01, 0, None)
    ]
    columns = "amount reversal_rows charge_rows unmatched_reversals still_counted"
    expected = [(12, 2, 1, 1, True), (Decimal("12.01"), 1, 0, 1, False)]
    assert answer(queries.reversal_matching, columns, records) == expected


def test_version_count_ignores_file_month(answer):
    records = [
        record(),
        record(data_file_month=4),
        record(fare_amount=None),
        record(minutes=5),
    ]
    columns = "copies versions lowest_fare highest_fare"
    assert answer(queries.check_raw_trip_keys_unique, columns, records) == [
        (3, 2, 10, 10)
    ]


def test_accepted_codes_require_exact_match_and_allow_nulls(answer):
    records = [
        record(rate_code="1.0"),
        record(payment_type="1 "),
        record(vendor_id=None),
        record(rate_code="6"),
    ]
    assert answer(
        queries.check_accepted_codes,
        "",
        records,
        zone_lookup=[make_zone("1", "A", "queens")],
    ) == [
        ("borough", "queens", 1, 1),
        ("payment_type", "1 ", 1, 0.25),
        ("rate_code", "1.0", 1, 0.25),
    ]


def test_profile_counts_empty_string_as_non_null_and_zero_as_non_positive(answer):
    records = [
        record(vendor_id="", tip_amount=0),
        record(vendor_id=None, tip_amount=None),
        record(),
    ]
    actual = answer(
        queries.raw_column_profile,
        "column_name null_count distinct_count non_positive_count",
        records,
    )
    assert len(actual) == 17 and {
        ("vendor_id", 1, 2, None),
        ("tip_amount", 1, 2, 1),
    } < set(actual)


def test_fare_audit_flags_one_cent_mismatch_and_treats_null_charge_as_zero(answer):
    records = [
        record(total_amount=12.01),
        record(airport_fee=1.25),
        record(extra=None),
        record(total_amount=None),
    ]
    actual = answer(
        queries.fare_total_audit,
        "checked_rows over_rows under_rows net_gap largest_gap",
        records,
    )
    assert actual == [(3, 1, 1, Decimal("-1.24"), Decimal("1.25"))]


def test_load_audit_counts_each_line_in_exactly_one_category(answer):
    csv_lines = ["FARE_AMOUNT,Zed,alpha", "1,x,y", "", '1,"x,y', "1.001,x,y"]
    line_records = [
        {"file_name": "a.csv", "line_no": line_no, "line": text}
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    columns = "data_lines loaded_lines bad_shape_lines bad_value_lines extra_columns"
    assert answer(
        queries.trip_file_load_audit, columns, trip_file_lines=line_records
    ) == [(4, 1, 2, 1, "alpha,zed")]


def test_quarantine_reports_first_failed_rule_and_rejects_all_but_one_duplicate(answer):
    records = [record()] * 3 + [
        record(trip_distance=None, fare_amount=0),
        record(minutes=300),
    ]
    actual = answer(queries.quarantine_rejected_trips, "reason", records)
    assert actual == [("distance",), ("duplicate",), ("duplicate",), ("duration",)]


def test_reconciliation_keeps_duplicate_trip_from_earliest_file(answer):
    records = [
        record(data_file_month=4),
        record(),
        record(total_amount=-5),
        record(total_amount=None),
    ]
    assert answer(queries.layer_reconciliation, "", records) == [
        (2023, 3, 3, 2, 0, 1, 7, -5, 0, 12),
        (2023, 4, 1, 0, 1, 0, 12, 0, 12, 0),
    ]


def test_lateness_counts_calendar_months_across_year_boundary(answer):
    records = [record(), record(minutes=5, data_file_year=2022, data_file_month=12)]
    assert answer(queries.misfiled_trips, "", records) == [
        (MARCH, -3, 1, 12, 0.5),
        (MARCH, 0, 1, 12, 1),
    ]


def test_fact_diff_reports_trips_added_removed_and_changed_by_candidate_rules(answer):
    cheaper_without_passengers = record(
        passenger_count=0, fare_amount=8, tip_amount=1.6
    )
    records = [
        record(),
        cheaper_without_passengers,
        record(minutes=59),
        record(minutes=60),
    ]
    records.append(record(minutes=5, passenger_count=None))
    assert answer(
        queries.fact_build_diff,
        "change_type changed_columns current_total candidate_total",
        records,
    ) == [
        ("added", None, None, 12),
        ("changed", "fare_amount,passenger_count,tip_amount", 12, 12),
        ("removed", None, 12, None),
    ]


def test_zone_with_null_name_matches_and_null_id_does_not_mask_orphans(answer):
    zones = [make_zone("1", None, None), make_zone(None, "A", "Queens")]
    actual = answer(queries.check_zone_relationships, "", [record()], zone_lookup=zones)
    assert actual == [("dropoff", "2", 1, 12, IDES, IDES)]


def test_outlier_must_exceed_threshold_in_group_of_at_least_five_trips(answer):
    fares_by_rate_code = {
        "1": (9, 10, 10, 11, 14),
        "2": (9, 10, 10, 11, 14.01),
        "3": (10, 10, 10, 99),
    }
    records = [
        record(
            minutes=10 * int(rate_code) + index, rate_code=rate_code, fare_amount=fare
        )
        for rate_code, fares in fares_by_rate_code.items()
        for index, fare in enumerate(fares)
    ]
    columns = "fare_amount q1_fare q3_fare group_trips"
    assert answer(queries.fare_outliers_by_route, columns, records) == [
        (14.01, 10, 11, 5)
    ]


def test_volume_at_50_and_150_percent_of_baseline_is_normal(answer):
    weekly_counts = [4, 4, 4, 4, 2, 6, 7, 1, 0, 4]
    records = [
        record(NOON + timedelta(weeks=week), 1 + n)
        for week, trip_count in enumerate(weekly_counts)
        for n in range(trip_count)
    ]
    statuses = [
        status
        for _, status in answer(
            queries.daily_volume_anomalies, "pickup_date status", records
        )
    ]
    assert statuses == ["no_baseline"] * 4 + [
        "normal",
        "normal",
        "high",
        "low",
        "missing",
        "normal",
    ]


def test_drift_compares_only_adjacent_months(answer):
    distance_by_day = {(1, 1): 1, (1, 2): 2, (2, 1): 2, (2, 2): 2, (2, 3): 5, (4, 1): 9}
    records = [
        record(datetime(2023, *month_day), trip_distance=distance)
        for month_day, distance in distance_by_day.items()
    ]
    actual = answer(
        queries.monthly_metric_drift,
        "metric trips trips_before largest_gap mean_ratio",
        records,
    )
    assert [row[1:] for row in actual] == [
        (3, 2, 0, 1),
        pytest.approx((3, 2, 0.5, 2)),
        (3, 2, 0, 1),
    ]


def test_near_duplicates_ten_seconds_apart_cluster_transitively_across_midnight(answer):
    pickups = [
        datetime(2023, 3, 15, 23, 59, 55) + timedelta(seconds=offset)
        for offset in (0, 10, 20, 30.000001)
    ]
    records = [
        *map(record, pickups),
        record(pickups[0] + timedelta(seconds=1), fare_amount=11),
    ]
    assert (
        answer(queries.near_duplicate_clusters, "cluster_size", records) == [(3,)] * 3
    )
