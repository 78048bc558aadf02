"""Pickup and dropoff zone reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numbers import share_of_group_total
from meterhouse.operators.frames import explode_cases, top_n_per_group
from meterhouse.operators.lineage import checkpoint_and_measure
from meterhouse.operators.wide_sums import sum_cents
from meterhouse.plans.reports.measures import PICKUP_HOUR, PICKUP_YEAR, ROUTE, summarise
from meterhouse.plans.warehouse.places import AIRPORT_AREA, with_zone
from meterhouse.services import SERVICES


def unpivot_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup row and a dropoff row with `zone_role`, `location_id` and `hour_of_day`."""
    endpoints = {
        "pickup": {
            "location_id": F.col("pulocationid"),
            "hour_of_day": F.hour("pickup_datetime"),
        },
        "dropoff": {
            "location_id": F.col("dolocationid"),
            "hour_of_day": F.hour("dropoff_datetime"),
        },
    }
    return explode_cases(trips, "zone_role", endpoints)


def top_zones(trips: DataFrame, zones: DataFrame, limit: int = 10) -> DataFrame:
    """Return each service's top pickup and dropoff zones by trip count, with their trip and revenue shares."""
    keys = ("service", "zone_role")
    totals = summarise(
        unpivot_trip_endpoints(trips), [*keys, "location_id"], "trips", "revenue"
    )
    shares = {
        "trip_share": share_of_group_total("trips", *keys),
        "revenue_share": share_of_group_total("revenue", *keys),
    }
    ranked = top_n_per_group(
        totals.withColumns(shares),
        keys,
        [F.desc("trips"), "location_id"],
        limit,
        "zone_rank",
    )
    enriched = with_zone(ranked, "location_id", zones, zone_name="zone_name")
    return enriched.select(
        *keys, "zone_rank", "location_id", "zone_name", "trips", "revenue", *shares
    )


def zone_concentration(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Measure the concentration of trips and revenue across pickup zones, per service and year.

    Returns the share of the `top_n` zones by trip count, the minimum number of zones covering 50% and 80% of
    trips, and the effective number of zones (inverse Herfindahl-Hirschman index).
    """
    keys = ("service", "pickup_year")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("pickups"), "pulocationid")
    ranked = summarise(
        trips, ["service", PICKUP_YEAR, "pulocationid"], "revenue", pickups="count(*)"
    ).withColumns(
        {
            "is_top": F.row_number().over(rank_window) <= top_n,
            "in_busier_zones": F.sum("pickups").over(rank_window) - F.col("pickups"),
            "in_all_zones": F.sum("pickups").over(Window.partitionBy(*keys)),
        }
    )
    return summarise(
        ranked,
        keys,
        trips="sum(pickups)",
        zones="count(*)",
        top_trip_share="sum(pickups) FILTER (WHERE is_top) / sum(pickups)",
        top_revenue_share="try_divide(sum(revenue) FILTER (WHERE is_top), sum(revenue))",
        zones_for_half="count_if(in_busier_zones * 2 < in_all_zones)",
        zones_for_four_fifths="count_if(in_busier_zones * 5 < in_all_zones * 4)",
        effective_zones="1 / sum(pow(pickups / in_all_zones, 2))",
    )


def top_tolls(trips: DataFrame, zones: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by total tolls.

    Tolls are summed as integer cents so that ties are exact. A total that overflows bigint is null but keeps its rank.
    """
    count_exprs = {"trips": "count(*)", "tolled_trips": "count_if(tolls_amount > 0)"}
    totals = sum_cents(trips, "pulocationid", "tolls_amount", **count_exprs)
    sort_keys = [F.desc("size_order"), "pulocationid"]
    ranked = top_n_per_group(
        totals.orderBy(*sort_keys).limit(limit), [], sort_keys, limit, "toll_rank"
    )
    enriched = with_zone(ranked, "pulocationid", zones, zone_name="zone_name")
    return enriched.selectExpr(
        "toll_rank", "pulocationid", "zone_name", "cents AS toll_cents", *count_exprs
    )


def borough_flows(
    trips: DataFrame, zone_boroughs: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return trips and revenue per borough pair, with map coordinates. Zones with no borough form one group."""
    routes = summarise(trips, ["service", *ROUTE], "trips", "revenue")
    routes = with_zone(
        routes, "pulocationid", zone_boroughs, pickup_borough_id="borough_id"
    )
    routes = with_zone(
        routes, "dolocationid", zone_boroughs, dropoff_borough_id="borough_id"
    )
    keys = ("service", "pickup_borough_id", "dropoff_borough_id")
    flows = summarise(routes, keys, trips="sum(trips)", revenue="sum(revenue)")
    flows = flows.withColumn(
        "outflow_share", share_of_group_total("trips", "service", "pickup_borough_id")
    )
    for role in ("pickup", "dropoff"):
        coords = boroughs.select("borough_id", "map_lat", "map_lon")
        coords = coords.toDF(f"{role}_borough_id", f"{role}_lat", f"{role}_lon")
        flows = flows.join(coords, f"{role}_borough_id", "left").select(
            *flows.columns, f"{role}_lat", f"{role}_lon"
        )
    return flows


def airport_service(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip counts, fares, trip lengths and airport fees by airport, direction and pickup hour."""
    airports = zones.filter(F.col("service_zone") == AIRPORT_AREA).select(
        "location_id", "zone_name"
    )
    group_exprs = [
        "location_id",
        "IF(zone_role = 'pickup', 'from', 'to') AS direction",
        PICKUP_HOUR,
        "zone_name",
    ]
    return summarise(
        unpivot_trip_endpoints(trips).join(airports, "location_id"),
        group_exprs,
        "trips",
        "avg_fare",
        "avg_minutes",
        "avg_miles",
        fee_trips="count_if(airport_fee > 0)",
        airport_fees="coalesce(sum(airport_fee), 0)",
    )


def zone_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickups per service, number of days with pickups, and longest gap in days without one."""
    count_exprs = {
        f"{service.name}_pickups": f"count_if(service = '{service.name}')"
        for service in SERVICES
    }
    daily = summarise(trips, ["pulocationid AS location_id", "dateid"], **count_exprs)
    previous_day = F.lag("dateid").over(
        Window.partitionBy("location_id").orderBy("dateid")
    )
    zone_stats = summarise(
        daily.withColumn("gap", F.datediff("dateid", previous_day) - 1),
        ["location_id"],
        **{name: f"sum({name})" for name in count_exprs},
        days_served="count(*)",
        inner_gap="max(gap)",
        first_served="min(dateid)",
        last_served="max(dateid)",
    )
    zone_stats, date_range = checkpoint_and_measure(
        zone_stats, F.expr("struct(min(first_served), max(last_served))")
    )

    first_day, last_day = (F.lit(day).cast("date") for day in date_range)
    served_gap = F.greatest(
        "inner_gap",
        F.datediff("first_served", first_day),
        F.datediff(last_day, "last_served"),
    )
    longest_gap = F.coalesce(served_gap, F.datediff(last_day, first_day) + 1).alias(
        "longest_gap_days"
    )
    coverage = zones.join(zone_stats, "location_id", "left")
    return coverage.select(
        "location_id",
        "zone_name",
        "service_zone",
        *count_exprs,
        "days_served",
        longest_gap,
    ).fillna(0)


def zone_imbalance(trips: DataFrame) -> DataFrame:
    """Return arrivals, departures and hourly and cumulative net arrivals per zone for all 24 hours of the day."""
    counts = summarise(
        unpivot_trip_endpoints(trips),
        ["location_id", "hour_of_day"],
        moves="struct(count_if(zone_role = 'pickup') AS departures, count_if(zone_role = 'dropoff') AS arrivals)",
    )
    per_zone = summarise(
        counts,
        ["location_id"],
        by_hour="map_from_entries(collect_list(struct(hour_of_day, moves)))",
    )
    hourly = per_zone.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour_of_day"
    ).selectExpr(
        "location_id",
        "hour_of_day",
        "coalesce(try_element_at(by_hour, hour_of_day).departures, 0) AS departures",
        "coalesce(try_element_at(by_hour, hour_of_day).arrivals, 0) AS arrivals",
    )
    running_net = F.sum("net_arrivals").over(
        Window.partitionBy("location_id").orderBy("hour_of_day")
    )
    return hourly.withColumn(
        "net_arrivals", F.expr("arrivals - departures")
    ).withColumn("running_net", running_net)
