"""The zone and borough dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.name_match import match_names
from meterhouse.plans.geo.coordinates import (
    CITY_BOROUGHS,
    get_entity_points,
    geocode_by_name,
)

# Borough names that share one of these keywords match, regardless of any other differences.
BOROUGH_KEYWORDS = ("BRONX", "STATEN", "NEWARK")

# `service_zone` values for the city centre, the airports, and placeholder location IDs.
CENTRAL_AREA = "Yellow Zone"
AIRPORT_AREA = "Airports"
NO_AREA = "N/A"


def borough_dimension(boroughs: DataFrame, triples: DataFrame) -> DataFrame:
    """Enrich each borough with its knowledge graph entity and coordinates, matched by name."""
    points = get_entity_points(triples, CITY_BOROUGHS).withColumnsRenamed(
        {"lat": "map_lat", "lon": "map_lon"}
    )
    return geocode_by_name(boroughs, "borough", points.filter("map_lat IS NOT NULL"))


def zone_dimension(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Resolve each zone's free-text borough name to a `borough_id`, returning one row per match.

    Unmatched zones appear once with a null `borough_id`.
    """
    matches = match_names(
        zones.select("borough"), boroughs.select("borough"), BOROUGH_KEYWORDS
    )
    borough_ids = matches.join(
        boroughs.selectExpr("borough AS right_name", "borough_id"), "right_name"
    )
    enriched_zones = zones.join(
        borough_ids.selectExpr("left_name AS borough", "borough_id"), "borough", "left"
    )
    return enriched_zones.select(
        "location_id", "zone_name", "service_zone", "borough_id"
    )


def deduplicate_zone_boroughs(zones: DataFrame) -> DataFrame:
    """Keep the lowest `borough_id` per zone so that joins to the zone dimension do not duplicate trips."""
    return zones.groupBy("location_id", "zone_name", "service_zone").agg(
        F.min("borough_id").alias("borough_id")
    )


def with_zone(
    rows: DataFrame, zone_id_col: str, zones: DataFrame, **columns: str
) -> DataFrame:
    """Left join zone attributes on `zone_id_col`, specified as `alias="zone_column"`; unknown zones get nulls."""
    attributes = zones.selectExpr(
        f"location_id AS {zone_id_col}",
        *[f"{old} AS {new}" for new, old in columns.items()],
    )
    return rows.join(attributes, zone_id_col, "left")
