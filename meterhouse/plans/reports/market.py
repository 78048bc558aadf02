"""Taxi versus for-hire market share. Uses landed records because for-hire services have no fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import union_all, filter_without_pushdown
from meterhouse.operators.records import Field, with_typed_fields
from meterhouse.plans.landing.staging import validate_records
from meterhouse.plans.reports.measures import summarise
from meterhouse.services import SERVICES

_FOR_HIRE_FIELDS = (
    Field("pickup_datetime", "timestamp_ntz", "pickup_datetime"),
    Field("pulocationid", "bigint", "PULocationID"),
)


def taxi_share(landed_records: DataFrame) -> DataFrame:
    """Return each service's pickup count and the combined taxi share, per zone and year.

    For-hire records have no fares to validate, so data quality rules are skipped for all services to keep the
    counts comparable.
    """
    is_valid_pickup = "size(bad_keys) = 0 AND pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL"
    records_by_service = {
        service.name: validate_records(landed_records, service) for service in SERVICES
    }
    for_hire_records = landed_records.filter(F.col("source_file").startswith("fhv"))
    records_by_service["for_hire"] = with_typed_fields(
        for_hire_records, "payload", _FOR_HIRE_FIELDS
    )
    pickups = union_all(
        filter_without_pushdown(df, is_valid_pickup).selectExpr(
            f"'{name}' AS service", "pickup_datetime", "pulocationid"
        )
        for name, df in records_by_service.items()
    )
    return summarise(
        pickups,
        ["year(pickup_datetime) AS pickup_year", "pulocationid"],
        **{
            f"{name}_pickups": f"count_if(service = '{name}')"
            for name in records_by_service
        },
        taxi_share="count_if(service != 'for_hire') / count(*)",
    )
