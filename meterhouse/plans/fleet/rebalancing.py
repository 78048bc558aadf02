"""Rebalancing of empty taxis between zones by hour of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import checkpoint, checkpoint_and_measure
from meterhouse.operators.transport import solve_transport_problem
from meterhouse.plans.reports.measures import ROUTE, summarise
from meterhouse.plans.warehouse.places import CENTRAL_AREA, NO_AREA, with_zone
from meterhouse.services import GREEN, SERVICES

# Each combination of service and hour of day is solved independently.
_PROBLEM_KEY = ("service", "hour_of_day")
_HOURS_PER_DAY = 24

_EXCLUSION_REASON_SQL = f"""CASE
    WHEN listed_id IS NULL THEN 'unlisted_zone'
    WHEN area = '{NO_AREA}' THEN 'no_place'
    WHEN area = '{CENTRAL_AREA}' AND service = '{GREEN.name}' AND surplus < 0 THEN 'pickups_not_allowed'
END"""


def build_rebalancing_plan(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the moves that meet the most demand with the least empty driving, per service and hour of day.

    A zone has a surplus in an hour if a service's dropoffs there exceed its pickups, and a deficit in the opposite case.
    Taxis can move between zones connected by a trip in either direction, at those trips' mean duration.
    `action` is 'move', 'idle' (residual surplus, `from_zone` only) or 'unmet' (residual deficit, `to_zone` only).
    `taxis` is the total over the full history, and `taxis_per_day` is the daily average.

    All surpluses and deficits are accounted for, and `reason` explains each residual: the zone is unknown
    ('unlisted_zone') or has no physical location ('no_place'), the service may not pick up there
    ('pickups_not_allowed'), or no route connects it to remaining supply or demand ('no_counterpart').
    """
    flows = summarise(
        trips,
        [
            "service",
            *ROUTE,
            "hour(pickup_datetime) AS pickup_hour",
            "hour(dropoff_datetime) AS dropoff_hour",
        ],
        "trips",
        minutes="sum(trip_minutes)",
        first_day="min(dateid)",
        last_day="max(dateid)",
    )
    flows, num_days = checkpoint_and_measure(
        flows, F.expr("datediff(max(last_day), min(first_day)) + 1")
    )
    balances = with_zone(
        _compute_zone_balances(flows),
        "zone",
        zones,
        listed_id="location_id",
        area="service_zone",
    )
    balances = balances.selectExpr(
        *_PROBLEM_KEY, "zone", "surplus", f"{_EXCLUSION_REASON_SQL} AS obstacle"
    )

    # Only zones in the lookup are eligible, so the number of lanes per hour is bounded regardless of trip volume.
    eligible = balances.filter("obstacle IS NULL")
    supply = eligible.filter("surplus > 0").selectExpr(
        *_PROBLEM_KEY, "zone AS src", "surplus AS supply"
    )
    demand = eligible.filter("surplus < 0").selectExpr(
        *_PROBLEM_KEY, "zone AS dst", "-surplus AS demand"
    )
    lanes = (
        _estimate_drive_seconds(flows)
        .join(supply, "src")
        .join(demand, [*_PROBLEM_KEY, "dst"])
    )
    moves = checkpoint(
        solve_transport_problem(
            lanes, *_PROBLEM_KEY, tasks=len(SERVICES) * _HOURS_PER_DAY
        )
    )

    move_actions = moves.selectExpr(
        *_PROBLEM_KEY,
        "'move' AS action",
        "src AS from_zone",
        "dst AS to_zone",
        "amount AS taxis",
        "cost / 60 AS drive_minutes",
    )
    plan = union_all([move_actions, _compute_residual_balances(balances, moves)])
    plan = with_zone(
        with_zone(plan, "from_zone", zones, from_name="zone_name"),
        "to_zone",
        zones,
        to_name="zone_name",
    )
    taxis_per_day = (F.col("taxis") / F.lit(num_days)).alias("taxis_per_day")
    zone_cols = ("from_zone", "from_name", "to_zone", "to_name")
    return plan.select(
        *_PROBLEM_KEY,
        "action",
        *zone_cols,
        "taxis",
        taxis_per_day,
        "drive_minutes",
        "reason",
    )


def _compute_zone_balances(flows: DataFrame) -> DataFrame:
    arrivals = flows.selectExpr(
        "service",
        "dropoff_hour AS hour_of_day",
        "dolocationid AS zone",
        "trips AS surplus",
    )
    departures = flows.selectExpr(
        "service",
        "pickup_hour AS hour_of_day",
        "pulocationid AS zone",
        "-trips AS surplus",
    )
    return summarise(
        arrivals.union(departures), [*_PROBLEM_KEY, "zone"], surplus="sum(surplus)"
    )


def _compute_residual_balances(balances: DataFrame, moves: DataFrame) -> DataFrame:
    outflows = moves.selectExpr(*_PROBLEM_KEY, "src AS zone", "-amount AS surplus")
    inflows = moves.selectExpr(*_PROBLEM_KEY, "dst AS zone", "amount AS surplus")
    changes = union_all([balances, outflows, inflows])
    residuals = summarise(
        changes,
        [*_PROBLEM_KEY, "zone"],
        surplus="sum(surplus)",
        obstacle="max(obstacle)",
    )
    return residuals.filter("surplus != 0").selectExpr(
        *_PROBLEM_KEY,
        "IF(surplus > 0, 'idle', 'unmet') AS action",
        "IF(surplus > 0, zone, NULL) AS from_zone",
        "IF(surplus < 0, zone, NULL) AS to_zone",
        "abs(surplus) AS taxis",
        "coalesce(obstacle, 'no_counterpart') AS reason",
    )


def _estimate_drive_seconds(flows: DataFrame) -> DataFrame:
    forward = flows.selectExpr(
        "pulocationid AS src", "dolocationid AS dst", "trips", "minutes"
    )
    reverse = flows.selectExpr(
        "dolocationid AS src", "pulocationid AS dst", "trips", "minutes"
    )
    return summarise(
        forward.union(reverse),
        ["src", "dst"],
        cost="CAST(rint(sum(minutes) * 60) AS bigint) DIV sum(trips)",
    )
