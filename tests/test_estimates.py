"""Check that sketch-based approximate queries stay within their error bounds."""

import math

import pandas as pd

from tests.comparing import get_expected_result, parametrize_folders
from tripmart.reports import queries


@parametrize_folders("awkward", "sf0.1")
def test_top_destinations_are_within_half_a_percent(spark, folder):
    actual = (
        queries.approx_top_destinations(spark, folder)
        .toPandas()
        .sort_values("place")
        .groupby("pickup_location_id")
    )
    destinations_by_zone = (
        get_expected_result("fct_trips", folder)
        .groupby("pickup_location_id")
        .dropoff_location_id
    )
    assert actual.groups.keys() == destinations_by_zone.groups.keys()
    for zone, destinations in destinations_by_zone:
        top_k = actual.get_group(zone)
        counts = destinations.value_counts()
        tolerance = len(destinations) // 200
        exact_counts = counts[top_k.dropoff_location_id].to_numpy()
        assert list(top_k.place) == [1, 2, 3][: len(counts)]
        assert (
            top_k.dropoff_location_id.is_unique
            and top_k.estimated_trips.is_monotonic_decreasing
        )
        assert set(top_k.zone_trips) == {len(destinations)}
        assert abs(top_k.estimated_trips - exact_counts).max() <= tolerance
        assert (
            counts.drop(top_k.dropoff_location_id) <= exact_counts.min() + tolerance
        ).all()


@parametrize_folders("awkward", "sf0.1")
def test_fare_quantile_rank_error_is_within_half_a_percent(spark, folder):
    group_keys = ["pickup_year", "pickup_month", "pickup_borough"]
    fill_values = {"pickup_borough": "none"}
    actual = (
        queries.approx_fare_quantiles(spark, folder)
        .toPandas()
        .fillna(fill_values)
        .set_index(group_keys)
    )
    groups = (
        get_expected_result("fct_trips", folder)
        .fillna(fill_values)
        .groupby(group_keys)
        .total_amount
    )
    assert len(actual) == groups.ngroups
    for key, amounts in groups:
        row = actual.loc[key]
        sorted_amounts = sorted(amounts)
        trip_count = len(amounts)
        assert row.trips == trip_count
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * trip_count / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * trip_count / 100), trip_count)
            assert (
                sorted_amounts[min_rank - 1]
                <= row[f"p{percentile}_total"]
                <= sorted_amounts[max_rank - 1]
            )


@parametrize_folders("awkward", "sf0.1")
def test_distinct_routes_are_within_five_percent(spark, folder):
    fact = get_expected_result("fct_trips", folder)
    actual = (
        queries.approx_distinct_routes(spark, folder)
        .toPandas()
        .set_index(["grain", "period_start"])
        .sort_index()
    )
    route_ids = fact.groupby(["pickup_location_id", "dropoff_location_id"]).ngroup()
    for grain in ("day", "month", "year"):
        routes_by_period = route_ids.groupby(
            pd.to_datetime(fact.pickup_date)
            .dt.to_period(grain[0].upper())
            .dt.start_time.dt.date
        )
        assert actual.loc[grain].trips.to_dict() == routes_by_period.size().to_dict()
        error = abs(actual.loc[grain].estimated_routes - routes_by_period.nunique())
        assert (error <= (0.05 * routes_by_period.nunique()).clip(lower=2)).all()
