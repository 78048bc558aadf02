"""Tests that approximate results match the exact values within each job's error tolerance."""

from math import ceil, floor

from meterhouse.plans.reports import jobs
from tests.compare import query_trips


def test_route_percentile_rank_error_is_within_one_percent(spark, odd_data_dir):
    sql = """SELECT pulocationid, dolocationid, list_sort(list(trip_minutes)), list_sort(list(fare_amount))
             FROM trips GROUP BY ALL"""
    values_by_route = {
        (pickup, dropoff): values
        for pickup, dropoff, *values in query_trips(odd_data_dir, sql)
    }
    rows = jobs.approx_route_percentiles(spark, odd_data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_route)
    for row in rows:
        for metric, values in zip(("minutes", "fare"), values_by_route[row[:2]]):
            assert row.trips == len(values)
            for percentile in (50, 95):
                min_rank = max(floor((percentile - 1) * row.trips / 100), 1)
                max_rank = ceil((percentile + 1) * row.trips / 100)
                assert (
                    values[min_rank - 1]
                    <= row[f"{metric}_p{percentile}"]
                    <= values[max_rank - 1]
                )


def test_route_coverage_error_is_within_five_percent(spark, odd_data_dir):
    sql = """SELECT service, month, count(*) FILTER (pickup_month = month),
                 count(DISTINCT (pulocationid, dolocationid)) FILTER (pickup_month = month),
                 count(DISTINCT (pulocationid, dolocationid))
             FROM (SELECT DISTINCT service, pickup_month AS month FROM trips) JOIN trips USING (service)
             WHERE pickup_month BETWEEN month - INTERVAL 11 MONTH AND month GROUP BY ALL"""
    rows = jobs.approx_route_coverage(spark, odd_data_dir).collect()
    for row, exact_row in zip(
        sorted(rows), sorted(query_trips(odd_data_dir, sql)), strict=True
    ):
        assert row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= max(2, count / 20)
            for estimate, count in zip(row[3:], exact_row[3:])
        )


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, odd_data_dir
):
    sql = "SELECT pulocationid, dolocationid, hour(pickup_datetime), count(*) FROM trips GROUP BY ALL"
    exact_counts = {row[:3]: row[3] for row in query_trips(odd_data_dir, sql)}
    total = sum(exact_counts.values())
    rows = jobs.approx_frequent_routes(spark, odd_data_dir).collect()
    assert (
        {row[:3] for row in rows}
        >= {key for key, count in exact_counts.items() if count > 0.0002 * total}
        != set()
    )
    for row in rows:
        assert row.total_trips == total
        assert (
            abs(row.est_trips - exact_counts[row[:3]])
            <= 0.0001 * total
            <= exact_counts[row[:3]]
        )
