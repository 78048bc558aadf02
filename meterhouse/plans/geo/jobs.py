"""Knowledge graph jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.geo.classes import resolve_class_membership
from meterhouse.plans.geo.coordinates import (
    CITY_BOROUGHS,
    get_entity_points,
    find_places_in_boroughs,
    geocode_zones,
)
from meterhouse.plans.warehouse.places import deduplicate_zone_boroughs, zone_dimension
from meterhouse.sources.folders import resolve_output_folder
from meterhouse.sources.inputs import read_input
from meterhouse.sources.table import store


def write_zone_coordinates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labels and coordinates of all places located in a borough, sorted by borough and place."""
    places = find_places_in_boroughs(read_input(spark, data_dir, "geo_triples"))
    # Use the key as a tiebreaker, so many places with the same name can still be spread across tasks.
    sorted_places = places.orderBy(
        "borough_label", "zone_label", "borough_entity", "zone_entity", "point_text"
    )
    return store(
        sorted_places, resolve_output_folder(spark, out_dir) / "zone_coordinates"
    )


def write_borough_coordinates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entities: Sequence[str] = CITY_BOROUGHS,
) -> DataFrame:
    """Write the labels and coordinates of the given entities, which default to the city's boroughs."""
    points = get_entity_points(read_input(spark, data_dir, "geo_triples"), entities)
    return store(points, resolve_output_folder(spark, out_dir) / "borough_coordinates")


def get_class_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every class that each entity belongs to, directly or through subclasses."""
    return resolve_class_membership(read_input(spark, data_dir, "geo_triples"))


def geocode_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each taxi zone by looking up its name in the graph, falling back to its borough's centre."""
    boroughs = read_input(spark, data_dir, "boroughs")
    zones = deduplicate_zone_boroughs(
        zone_dimension(read_input(spark, data_dir, "zone_lookup"), boroughs)
    )
    return geocode_zones(zones, boroughs, read_input(spark, data_dir, "geo_triples"))
