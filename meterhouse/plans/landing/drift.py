"""Schema drift detection across landed files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.records import with_json_object

_VALUE_TYPE_CONDITIONS = {
    "null_values": "value_type = 'VOID'",
    "number_values": "value_type IN ('BIGINT', 'DOUBLE') OR startswith(value_type, 'DECIMAL')",
    "string_values": "value_type = 'STRING'",
}


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """Profile each top-level key per file: its occurrence count, its value types and whether it is new."""
    parsed = with_json_object(landed, "payload", "fields", "map<string, variant>")
    # Count each object once, using its first key or the single null-key row that an empty object explodes to.
    fields = parsed.selectExpr(
        "source_file",
        "fields IS NOT NULL AS is_object",
        "posexplode_outer(fields) AS (position, field_name, value)",
    ).withColumn("value_type", F.expr("coalesce(schema_of_variant(value), 'VOID')"))
    counts = fields.groupBy("source_file", "field_name").agg(
        F.count("*").alias("records"),
        F.expr("count_if(is_object AND coalesce(position, 0) = 0) AS objects"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _VALUE_TYPE_CONDITIONS.items()
        ],
    )

    objects_per_file = F.sum("objects").over(Window.partitionBy("source_file"))
    first_seen_file = F.min("source_file").over(
        Window.partitionBy(F.substring_index("source_file", "_", 1), "field_name")
    )
    return counts.select(
        "source_file",
        "field_name",
        "records",
        *_VALUE_TYPE_CONDITIONS,
        F.expr(f"records - ({' + '.join(_VALUE_TYPE_CONDITIONS)}) AS other_values"),
        (objects_per_file - F.col("records")).alias("absent"),
        (F.col("source_file") == first_seen_file).alias("is_new"),
    ).filter("field_name IS NOT NULL")
