"""Parse landed records, each with a `source_file` and a JSON `payload`, into typed staging rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import filter_without_pushdown
from meterhouse.operators.records import Field, with_typed_fields
from meterhouse.services import Service

# Maps lower-case column names to the publisher's mixed-case keys.
SOURCE_KEYS = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "airport_fee": "Airport_fee",
}


def get_staging_fields(service: Service) -> list[Field]:
    """Return a service's staging columns with their types and source keys."""
    return [
        Field(service.staged_names.get(name, name), dtype, SOURCE_KEYS.get(name, name))
        for name, dtype in service.raw_fields.items()
    ]


def get_staging_schema(service: Service) -> str:
    """Return a service's staging schema as a DDL string."""
    return ", ".join(
        f"{field.column} {field.kind}" for field in get_staging_fields(service)
    )


def is_from(service: Service) -> Column:
    """Return a predicate that checks whether `source_file` matches the service's file pattern."""
    return F.col("source_file").rlike(rf"\A(?:{service.file_pattern})\z")


def validate_records(
    landed_df: DataFrame, service: Service, accept_lower_case: bool = False
) -> DataFrame:
    """Return a service's landed records with their staging columns, `bad_keys`, and a rejection `reason` if invalid.

    Some files use all lower-case keys. These are read as a fallback only if `accept_lower_case` is set.
    """
    fields = get_staging_fields(service)
    mixed_case_fields = [
        field for field in fields if accept_lower_case and not field.key.islower()
    ]
    fallbacks = {
        field.column: Field(f"_spare_{field.column}", field.kind, field.key.lower())
        for field in mixed_case_fields
    }
    typed_df = with_typed_fields(
        landed_df.filter(is_from(service)), "payload", [*fields, *fallbacks.values()]
    )
    reason = F.expr(
        "CASE WHEN NOT is_object THEN 'not_an_object' WHEN size(bad_keys) > 0 THEN 'bad_value' END"
    )
    coalesced_cols = {
        name: F.coalesce(name, fallback.column) for name, fallback in fallbacks.items()
    }
    return typed_df.withColumns({**coalesced_cols, "reason": reason}).drop(
        "is_object", *[f.column for f in fallbacks.values()]
    )


def get_staged_rows(
    validated_df: DataFrame, service: Service, *passthrough_cols: str
) -> DataFrame:
    """Return the valid records, selecting `passthrough_cols` followed by the staging columns."""
    staging_cols = [field.column for field in get_staging_fields(service)]
    return filter_without_pushdown(validated_df, "reason IS NULL").selectExpr(
        *passthrough_cols, *staging_cols
    )


def get_quarantined_rows(validated_df: DataFrame, service: Service) -> DataFrame:
    """Return the invalid records with their original columns, `bad_keys` and `reason`."""
    return filter_without_pushdown(validated_df, "reason IS NOT NULL").drop(
        *[field.column for field in get_staging_fields(service)]
    )


def clear_staged_payloads(validated_df: DataFrame) -> DataFrame:
    """Null out the payloads of valid records before checkpointing, since only quarantined records need them."""
    return validated_df.withColumn(
        "payload", F.expr("IF(reason IS NULL, NULL, payload)")
    )
