"""Class membership resolution for knowledge graph entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import literal_table
from meterhouse.operators.graph import shortest_hops_from, find_nodes_reaching
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.plans.geo.statements import (
    INSTANCE_OF,
    SUBCLASS_OF,
    filter_by_predicate,
)

# Classes with more instances than this are salted to spread the join to their ancestors across tasks.
INSTANCES_PER_SHARE = 10_000


def resolve_class_membership(
    triples: DataFrame, instances_per_share: int = INSTANCES_PER_SHARE
) -> DataFrame:
    """Return each entity's direct and inherited classes, with the minimum number of subclass hops to each.

    The traversal covers only the class hierarchy, starting from classes that have instances. The much larger set of
    entities is joined once at the end. Adaptive query execution can't predict that join's fan-out, so
    skewed classes are salted.
    """
    instances = filter_by_predicate(triples, INSTANCE_OF, "entity", "src")
    ancestors = shortest_hops_from(
        filter_by_predicate(triples, SUBCLASS_OF, "src", "dst"), instances.select("src")
    )
    salt_counts = instances.groupBy("src").agg(
        F.ceil(F.count("*") / instances_per_share).alias("shares")
    )
    skewed_classes = prepare_lookup(salt_counts.filter("shares > 1"))
    num_salts = F.coalesce("shares", F.lit(1))
    salted = instances.join(skewed_classes, "src", "left").withColumn(
        "share", F.pmod(F.xxhash64("entity"), num_salts)
    )
    replicated = ancestors.join(skewed_classes, "src", "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.join(replicated, ["src", "share"])
        .groupBy("entity", F.col("dst").alias("class_entity"))
        .agg(F.min("hops").cast("int").alias("hops"))
    )


def get_class_members(triples: DataFrame, class_entity: str) -> DataFrame:
    """Return each `entity` that is an instance of the class or any of its transitive subclasses."""
    subclasses = find_nodes_reaching(
        filter_by_predicate(triples, SUBCLASS_OF, "src", "dst"), class_entity
    )
    classes = subclasses.union(
        literal_table(triples.sparkSession, [(class_entity,)], {"node": "string"})
    )
    instances = filter_by_predicate(triples, INSTANCE_OF, "entity", "node")
    return (
        instances.join(prepare_lookup(classes), "node", "left_semi")
        .select("entity")
        .distinct()
    )
