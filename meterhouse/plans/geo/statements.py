"""Helpers for querying knowledge graph triples by predicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import extract_latitude, extract_longitude

# Knowledge graph predicate IDs.
INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
LOCATED_IN = "P131"
COORDINATES = "P625"
LABEL = "label"

LABEL_LANGUAGE = "en"


def filter_by_predicate(
    triples: DataFrame, predicate: str, subject_alias: str, object_alias: str
) -> DataFrame:
    """Select a predicate's subjects and objects under the given aliases. Duplicates are preserved."""
    return triples.filter(F.col("pred") == predicate).selectExpr(
        f"subj AS {subject_alias}", f"obj AS {object_alias}"
    )


def labels(triples: DataFrame) -> DataFrame:
    """Return an (`entity`, `label`) row for every English label."""
    return filter_by_predicate(
        triples.filter(F.col("lang") == LABEL_LANGUAGE), LABEL, "entity", "label"
    )


def extract_coordinates(triples: DataFrame) -> DataFrame:
    """Return distinct (`entity`, `point_text`) pairs, with `lat` and `lon` where the text can be parsed."""
    points = filter_by_predicate(
        triples, COORDINATES, "entity", "point_text"
    ).distinct()
    return points.withColumns(
        {"lat": extract_latitude("point_text"), "lon": extract_longitude("point_text")}
    )


def with_label(entities: DataFrame, triples: DataFrame) -> DataFrame:
    """Add a display `label` for each `entity`: its first English label in sort order, falling back to its ID."""
    display_labels = (
        labels(triples).groupBy("entity").agg(F.min("label").alias("label"))
    )
    return entities.join(display_labels, "entity", "left").withColumn(
        "label", F.coalesce("label", "entity")
    )
