"""Geocoding for boroughs and zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import normalize_name
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.plans.geo.classes import get_class_members
from meterhouse.plans.geo.statements import (
    LOCATED_IN,
    labels,
    extract_coordinates,
    filter_by_predicate,
    with_label,
)

# Knowledge graph IDs for the borough class and the city's five boroughs.
BOROUGH_CLASS = "Q408804"
CITY_BOROUGHS = ("Q18424", "Q18435", "Q18438", "Q18442", "Q18426")


def get_entity_points(triples: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Return the label and all coordinates of the given entities."""
    entity_triples = triples.filter(F.col("subj").isin(*entities))
    return with_label(extract_coordinates(entity_triples), entity_triples).select(
        "entity", "point_text", "label", "lat", "lon"
    )


def find_places_in_boroughs(
    triples: DataFrame, borough_class: str = BOROUGH_CLASS
) -> DataFrame:
    """Return all coordinates of places located directly in any type of borough, with place and borough labels."""
    boroughs = with_label(get_class_members(triples, borough_class), triples)
    boroughs = boroughs.withColumnsRenamed(
        {"entity": "borough_entity", "label": "borough_label"}
    )
    zones = with_label(extract_coordinates(triples), triples).withColumnsRenamed(
        {"entity": "zone_entity", "label": "zone_label"}
    )
    located_in = filter_by_predicate(
        triples, LOCATED_IN, "zone_entity", "borough_entity"
    ).distinct()
    return (
        located_in.join(prepare_lookup(boroughs), "borough_entity")
        .join(zones, "zone_entity")
        .select(
            "borough_entity",
            "zone_entity",
            "point_text",
            "borough_label",
            "zone_label",
            "lat",
            "lon",
        )
    )


def geocode_by_name(
    df: DataFrame, name_column: str, candidates: DataFrame
) -> DataFrame:
    """Add the `entity` and coordinates of the candidate whose `label` matches the name, breaking ties by entity and point."""
    coordinate_cols = [
        name
        for name in candidates.columns
        if name not in ("entity", "point_text", "label")
    ]
    first_candidate = F.min(F.struct("entity", "point_text", *coordinate_cols)).alias(
        "first"
    )
    name_lookup = candidates.groupBy(normalize_name("label").alias("name")).agg(
        first_candidate
    )
    normalized = df.withColumn("name", normalize_name(name_column))
    return (
        normalized.join(name_lookup, "name", "left")
        .select(*df.columns, "first.*")
        .drop("point_text")
    )


def geocode_zones(
    zone_boroughs: DataFrame, boroughs: DataFrame, triples: DataFrame
) -> DataFrame:
    """Geocode each zone by name, falling back to its borough's centre. `origin` records the source used."""
    zones = prepare_lookup(zone_boroughs)
    name_matches = normalize_name("label") == normalize_name("zone_name")
    matched_entities = prepare_lookup(
        labels(triples).join(zones, name_matches, "left_semi").distinct()
    )
    # Filter to the few matched entities first, so the full graph is only scanned and never shuffled.
    matched_triples = triples.join(
        matched_entities.selectExpr("entity AS subj"), "subj", "left_semi"
    )
    candidates = (
        extract_coordinates(matched_triples)
        .join(matched_entities, "entity")
        .filter("lat IS NOT NULL")
    )

    centres = boroughs.filter("lat IS NOT NULL AND lon IS NOT NULL")
    centres = centres.selectExpr("borough_id", "lat AS centre_lat", "lon AS centre_lon")
    geocoded = geocode_by_name(zone_boroughs, "zone_name", candidates).join(
        centres, "borough_id", "left"
    )
    return geocoded.selectExpr(
        "location_id",
        "zone_name",
        "entity",
        "coalesce(lat, centre_lat) AS lat",
        "coalesce(lon, centre_lon) AS lon",
        "nvl2(entity, 'graph', nvl2(centre_lat, 'borough', 'none')) AS origin",
    )
