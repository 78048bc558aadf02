"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import re
from datetime import datetime, time, timedelta
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from meterhouse.operators.clustering import refine_clusters
from meterhouse.operators.intervals import daily_peak_overlap
from meterhouse.operators.name_match import match_names
from meterhouse.operators.quantiles import exact_percentiles
from meterhouse.operators.transport import min_cost_flow
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_exact_percentiles(spark):
    rng = random.Random(1)
    groups = {
        "single": [3.0],
        "equal": [2.5] * 40,
        "close": [1 + rng.randrange(9) * 1e-7 for _ in range(50)],
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 6) for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("nothing", None)]
    quantiles = {"least": 0, "low": 0.1, "middle": 0.5, "most": 1}
    result_df = exact_percentiles(
        make_df(spark, "name string, value double", rows), ["name"], quantiles
    )
    assert_same_rows(
        result_df.select("name", "size", "mean", *quantiles).collect(),
        [
            (
                name,
                len(values),
                np.mean(values),
                *np.quantile(values, [*quantiles.values()]),
            )
            for name, values in groups.items()
        ],
    )


def test_daily_peak_overlap(spark):
    rng = random.Random(1)
    base_time = datetime(2024, 3, 9)
    timestamps = [
        base_time + timedelta(hours=4 * step, microseconds=offset)
        for step in range(20)
        for offset in (0, 1, 2)
    ]
    intervals = [
        (name, *sorted(rng.choices(timestamps, k=2)))
        for name in ["many"] * 60 + ["few"] * 3
    ]
    intervals += [
        ("back to back", base_time, timestamps[3]),
        ("back to back", timestamps[3], base_time + timedelta(days=1)),
    ]

    peaks = {}
    for name, timestamp in product({name for name, *_ in intervals}, timestamps):
        active_count = sum(
            group == name and start <= timestamp < end
            for group, start, end in intervals
        )
        if active_count > peaks.get((name, timestamp.date()), (0,))[0]:
            peaks[name, timestamp.date()] = (active_count, timestamp)
    assert any(timestamp.time() == time.min for _, timestamp in peaks.values())

    intervals_df = make_df(
        spark, "name string, starts timestamp_ntz, ends timestamp_ntz", intervals
    )
    result_df = daily_peak_overlap(intervals_df, ["name"], "starts", "ends")
    assert collect_sorted_rows(result_df) == sorted(
        (*key, *peak) for key, peak in peaks.items()
    )


def test_match_names_agrees_with_pairwise_comparison(spark):
    def contains_like_pattern(text, pattern):
        return re.search(
            "".join(
                {"_": ".", "%": ".*"}.get(char, re.escape(char)) for char in pattern
            ),
            text,
            re.DOTALL,
        )

    def is_match(left, right):
        a = left.strip(" ").upper()
        b = right.strip(" ").upper()
        meets_min_length = min(len(left), len(right)) > 3
        return (
            a == b
            or ("BAB" in a and "BAB" in b)
            or (
                meets_min_length
                and (contains_like_pattern(a, b) or contains_like_pattern(b, a))
            )
        )

    def generate_names():
        return {
            "".join(rng.choices("aaAbbBcé _%\\", k=rng.randrange(9)))
            for _ in range(150)
        }

    rng = random.Random(1)
    left, right = generate_names(), generate_names()
    result_df = match_names(
        *(
            make_df(spark, "name string", zip([*side, *side, None]))
            for side in (left, right)
        ),
        ["bab"]
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in product(left, right) if is_match(*pair)
    )


@settings(deadline=None, database=None)
@given(
    cost=arrays(float, (2, 3), elements=st.sampled_from([1, 2, 5, 9, np.inf])),
    supply=arrays(np.int64, 2, elements=st.integers(0, 3)),
    demand=arrays(np.int64, 3, elements=st.integers(0, 2)),
)
def test_min_cost_flow_maximizes_flow_then_minimizes_cost(cost, supply, demand):
    def is_feasible(flow):
        return (
            (flow.sum(1) <= supply).all()
            and (flow.sum(0) <= demand).all()
            and np.isfinite(cost[flow > 0]).all()
        )

    def compute_objective(flow):
        return flow.sum(), -cost[flow > 0] @ flow[flow > 0]

    flow_ranges = [range(max_amount + 1) for max_amount in demand]
    candidate_flows = (
        np.reshape(amounts, cost.shape)
        for amounts in product(*flow_ranges, repeat=len(supply))
    )
    solution = min_cost_flow(cost, supply, demand)
    assert is_feasible(solution) and compute_objective(solution) == max(
        map(compute_objective, filter(is_feasible, candidate_flows))
    )


@pytest.mark.parametrize(
    ("points", "clusters"), [([], 0), ([1, 1, 2], 2), ([0, 1, 10, 11, 30, 31, 31], 3)]
)
def test_refine_clusters_populates_as_many_clusters_as_possible(
    spark, points, clusters
):
    df = make_df(
        spark, "vector array<double>, cluster int", [([point], 0) for point in points]
    )
    assignments = [
        (vector[0], cluster)
        for vector, cluster in refine_clusters(df, "vector", "cluster", k=3).collect()
    ]
    assert {cluster for _, cluster in assignments} == set(range(clusters))
    centroids = np.array(
        [
            np.mean([point for point, label in assignments if label == cluster])
            for cluster in range(clusters)
        ]
    )
    assert all(
        abs(centroids - point).argmin() == cluster for point, cluster in assignments
    )
