"""Tests for fleet planning against brute-force results and small hand-computed examples."""

from collections import Counter
from datetime import timedelta

import pytest

from meterhouse.plans.fleet import jobs
from meterhouse.services import GREEN, SERVICES, YELLOW
from tests.brute_force import all_shortest_paths, stationary_shares
from tests.builders import NOON, make_trip, write_tables
from tests.compare import assert_same_rows, query_trips, collect_sorted_rows


def test_fastest_paths_match_brute_force(spark, odd_data_dir):
    sql = """SELECT pulocationid, dolocationid, list_sort(list(seconds))[(count(*) + 1) // 2] FROM trips
             WHERE pulocationid != dolocationid GROUP BY 1, 2 HAVING count(*) >= 3"""
    edges = query_trips(odd_data_dir, sql)
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    expected = [
        (*pair, *length, direct_seconds.get(pair))
        for pair, length in all_shortest_paths(edges).items()
    ]
    assert_same_rows(jobs.route_fastest_paths(spark, odd_data_dir).collect(), expected)


def test_steady_state_matches_brute_force(spark, odd_data_dir):
    rows = jobs.fleet_steady_state(spark, odd_data_dir).collect()
    routes = query_trips(
        odd_data_dir,
        "SELECT service, pulocationid, dolocationid, count(*) FROM trips GROUP BY ALL",
    )
    for service in SERVICES:
        edges = [edge for service_name, *edge in routes if service_name == service.name]
        for column, damping in (("fleet_share", 0.85), ("pickup_share", 0)):
            shares = {
                row.location_id: row[column]
                for row in rows
                if row.service == service.name
            }
            assert shares == pytest.approx(stationary_shares(edges, damping), rel=1e-3)


def test_rebalancing_accounts_for_every_surplus_and_deficit(spark, odd_data_dir):
    sql = """SELECT service, hour(time), zone, sum(change) FROM (
                 SELECT service, dropoff_datetime AS time, dolocationid AS zone, 1 AS change FROM trips
                 UNION ALL SELECT service, pickup_datetime, pulocationid, -1 FROM trips)
             GROUP BY ALL HAVING sum(change) != 0"""
    net_outflow = Counter()
    for row in jobs.fleet_rebalancing_plan(spark, odd_data_dir).collect():
        assert row.taxis > 0 and (row.action == "move") == (row.reason is None)
        net_outflow[row.service, row.hour_of_day, row.from_zone] += row.taxis
        net_outflow[row.service, row.hour_of_day, row.to_zone] -= row.taxis
    balances = [
        (*key, taxis) for key, taxis in net_outflow.items() if key[-1] is not None
    ]
    assert_same_rows(balances, query_trips(odd_data_dir, sql))


def test_rebalancing_does_not_move_taxis_to_invalid_or_restricted_zones(
    spark, tmp_path
):
    zones = [
        (1, None, None, "Boro Zone"),
        (2, None, None, "Yellow Zone"),
        (3, None, None, "N/A"),
    ]
    yellow_trips = [
        make_trip(YELLOW, pulocationid=zone, dolocationid=1) for zone in (2, 3, 4)
    ]
    green_trips = [make_trip(GREEN, pulocationid=2, dolocationid=1)]
    data_dir = write_tables(
        tmp_path, yellow_trips=yellow_trips, green_trips=green_trips, zone_lookup=zones
    )
    plan_df = jobs.fleet_rebalancing_plan(spark, data_dir)
    assert collect_sorted_rows(
        plan_df, "service", "action", "from_zone", "to_zone", "taxis", "reason"
    ) == [
        ("green", "idle", 1, None, 1, "no_counterpart"),
        ("green", "unmet", None, 2, 1, "pickups_not_allowed"),
        ("yellow", "idle", 1, None, 2, "no_counterpart"),
        ("yellow", "move", 1, 2, 1, None),
        ("yellow", "unmet", None, 3, 1, "no_place"),
        ("yellow", "unmet", None, 4, 1, "unlisted_zone"),
    ]


def test_rebalancing_prefers_lowest_total_cost_over_greedy_move(spark, tmp_path):
    def make_route_trip(pickup_time, pickup_zone, dropoff_zone, minutes):
        return make_trip(
            YELLOW,
            pickup_time,
            minutes,
            pulocationid=pickup_zone,
            dolocationid=dropoff_zone,
        )

    # At noon, zones 1 and 2 each have a surplus taxi and zones 3 and 4 each need one.
    # Greedily moving 1 -> 3 would force the long move 2 -> 4.
    morning = NOON - timedelta(hours=4)
    trips = [
        make_route_trip(NOON, 3, 1, 5),
        make_route_trip(NOON, 4, 2, 40),
        make_route_trip(morning, 1, 4, 10),
        make_route_trip(morning, 2, 3, 12),
    ]
    data_dir = write_tables(tmp_path, yellow_trips=trips, zone_lookup=zip(range(1, 5)))
    plan_df = jobs.fleet_rebalancing_plan(spark, data_dir).filter("hour_of_day = 12")
    assert collect_sorted_rows(
        plan_df, "from_zone", "to_zone", "taxis", "drive_minutes"
    ) == [(1, 4, 1, 10), (2, 3, 1, 12)]
