"""Compare the fleet sizing and network queries with reference implementations on the same trips."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import get_expected_result, parametrize_folders, rows
from tests.made_up import NOON, record, write_upstream
from tripmart.fleet import queries
from tripmart.session import session_settings


def reference_min_fleet_size(trips: pd.DataFrame) -> int:
    """Return the trip count minus the size of a maximum bipartite matching.

    Edges connect trips that one cab could serve consecutively. The matching is found with augmenting paths.
    """
    wait_times = (
        trips.pickup_datetime.to_numpy()[None, :]
        - trips.dropoff_datetime.to_numpy()[:, None]
    )
    same_zone = (
        trips.pickup_location_id.to_numpy()[None, :]
        == trips.dropoff_location_id.to_numpy()[:, None]
    )
    can_follow = (
        same_zone
        & (wait_times >= np.timedelta64(0, "m"))
        & (wait_times <= np.timedelta64(60, "m"))
    )
    predecessor = {}

    def try_augment(trip: int, visited: set) -> bool:
        for successor in np.flatnonzero(can_follow[trip]):
            if successor not in visited:
                visited.add(successor)
                if successor not in predecessor or try_augment(
                    predecessor[successor], visited
                ):
                    predecessor[successor] = trip
                    return True
        return False

    return len(trips) - sum(try_augment(trip, set()) for trip in range(len(trips)))


def build_od_matrix(fact: pd.DataFrame) -> pd.DataFrame:
    zones = sorted({*fact.pickup_location_id, *fact.dropoff_location_id})
    return pd.crosstab(fact.pickup_location_id, fact.dropoff_location_id).reindex(
        zones, columns=zones, fill_value=0
    )


def modularity(adjacency: pd.DataFrame, communities: pd.Series) -> float:
    labels = communities[adjacency.index].to_numpy()
    degrees = adjacency.sum().to_numpy()
    total_degree = adjacency.sum().sum()
    return (
        (adjacency.to_numpy() - np.outer(degrees, degrees) / total_degree)
        * (labels[:, None] == labels)
    ).sum() / total_degree


@parametrize_folders("awkward", "sf0.01")
def test_minimum_fleet_size_matches_reference(spark, folder):
    trips_by_day = get_expected_result("fct_trips", folder).groupby("pickup_date")
    expected = [
        (day, len(trips), reference_min_fleet_size(trips))
        for day, trips in trips_by_day
    ]
    assert rows(queries.minimum_fleet_size(spark, folder)) == [
        (*row, row[1] / row[2]) for row in expected
    ]


def test_cab_wait_window_is_zero_to_sixty_minutes_inclusive(spark, tmp_path):
    epsilon = timedelta(microseconds=1)
    records = []
    for day, wait_time in enumerate(
        [-epsilon, timedelta(0), timedelta(hours=1), timedelta(hours=1) + epsilon]
    ):
        first_trip = record(NOON + timedelta(days=day))
        records += [
            first_trip,
            record(first_trip["dropoff_datetime"] + wait_time, pickup_location_id="2"),
        ]
    fleet_df = queries.minimum_fleet_size(
        spark, write_upstream(tmp_path, trip_records=records)
    )
    assert [cabs for _, cabs in rows(fleet_df, "pickup_date", "cabs")] == [2, 1, 1, 2]


@parametrize_folders("awkward", "sf0.001")
def test_flow_rank_matches_stationary_distribution(spark, folder):
    od_matrix = build_od_matrix(get_expected_result("fct_trips", folder))
    zone_count = len(od_matrix)
    transition_matrix = (
        od_matrix.div(od_matrix.sum(axis=1), axis=0).fillna(1 / zone_count).to_numpy()
    )
    expected = np.linalg.solve(
        np.eye(zone_count) - 0.85 * transition_matrix.T,
        np.full(zone_count, 0.15 / zone_count),
    )
    ranks = (
        queries.zone_flow_rank(spark, folder)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    assert list(ranks.index) == list(od_matrix.index)
    np.testing.assert_allclose(ranks.score, expected, rtol=1e-9)
    assert list(ranks.departures) == list(od_matrix.sum(axis=1))
    assert list(ranks.arrivals) == list(od_matrix.sum(axis=0))


@parametrize_folders("awkward", "sf0.01")
def test_fastest_paths_match_floyd_warshall(spark, folder):
    fact = get_expected_result("fct_trips", folder).query(
        "pickup_location_id != dropoff_location_id"
    )
    durations_by_route = fact.groupby(
        ["pickup_location_id", "dropoff_location_id"]
    ).trip_duration_minutes
    edge_costs = {
        route: sorted(minutes)[(len(minutes) - 1) // 2]
        for route, minutes in durations_by_route
        if len(minutes) >= 3
    }
    zones = sorted({zone for route in edge_costs for zone in route})
    path_costs = np.array(
        [
            [edge_costs.get((source, target), np.inf) * 1000 + 1 for target in zones]
            for source in zones
        ]
    )
    for via in range(len(zones)):
        path_costs = np.minimum(path_costs, path_costs[:, [via]] + path_costs[[via], :])
    expected = [
        (
            source,
            target,
            *divmod(path_costs[row, column], 1000),
            edge_costs.get((source, target)),
        )
        for row, source in enumerate(zones)
        for column, target in enumerate(zones)
        if source != target and np.isfinite(path_costs[row, column])
    ]
    assert rows(queries.zone_fastest_paths(spark, folder)) == expected


@parametrize_folders("sf0.01")
def test_communities_have_higher_modularity_than_boroughs(spark, folder):
    od_matrix = build_od_matrix(
        get_expected_result("fct_trips", folder).query(
            "pickup_location_id != dropoff_location_id"
        )
    )
    adjacency = od_matrix + od_matrix.T
    boroughs = (
        get_expected_result("stg_zones", folder)
        .set_index("zone_id")
        .borough.reindex(adjacency.index)
        .fillna("none")
    )
    communities = (
        queries.zone_flow_communities(spark, folder)
        .toPandas()
        .set_index("location_id", drop=False)
        .sort_index()
    )
    assert communities.trip_ends.to_dict() == adjacency.sum().to_dict()
    assert communities.community_id.equals(
        communities.groupby("community_id").location_id.transform("min")
    )
    assert (
        modularity(adjacency, communities.community_id)
        >= modularity(adjacency, boroughs) + 0.03
    )


def test_communities_do_not_depend_on_partitioning(spark, awkward):
    baseline = rows(queries.zone_flow_communities(spark, awkward))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert rows(queries.zone_flow_communities(spark, awkward)) == baseline


def test_poolable_trips_counts_pairs_without_materializing_them(spark, tmp_path):
    concurrent_trips = [
        record(minutes=1 + i / 1000, passenger_count=2) for i in range(100_000)
    ]
    (route,) = queries.poolable_trips(
        spark, write_upstream(tmp_path, trip_records=concurrent_trips)
    ).collect()
    assert (route.pairs, route.poolable_trips) == (100_000 * 99_999 // 2, 100_000)
    assert route.poolable_miles == pytest.approx(200_000)
