"""Trip fact tables: valid trips with a unique natural key, each assigned a surrogate key."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions.keys import surrogate_key
from meterhouse.operators.frames import with_expressions
from meterhouse.operators.key_set import KeySet
from meterhouse.operators.repeats import deduplicate_with_counts, single_rows
from meterhouse.plans.warehouse.cleansing import (
    DURATION_AND_SPEED,
    RecordsByService,
    filter_valid_trips,
)
from meterhouse.services import Service
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import read_raw_trips
from meterhouse.sources.table import Table

# The natural key of a trip; source records have no id column.
TRIP_KEY = (
    "vendorid",
    "payment_type_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "tip_amount",
    "pulocationid",
    "dolocationid",
    "fare_per_mile",
)

# The trip key across all services. The most selective column comes first to speed up sorting.
GROUPING_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_KEY if name != "pickup_datetime"),
    "service",
)

TRIP_ID = surrogate_key(*TRIP_KEY)

_DATES = {
    "dateid": "CAST(pickup_datetime AS date)",
    "pickup_month": "trunc(CAST(pickup_datetime AS date), 'MM')",
}
_MEASURES_AND_ID = {**DURATION_AND_SPEED, "trip_id": TRIP_ID}

# The fact table's sort order, followed by extra key columns to split skewed date and zone combinations.
_RANGE_PARTITION_COLUMNS = (
    "pickup_month",
    "dateid",
    "pulocationid",
    "pickup_datetime",
    "dropoff_datetime",
    "dolocationid",
)

# At this fraction, a key with tens of thousands of duplicates is almost certain to be sampled at least twice.
_HOT_KEY_SAMPLE_FRACTION = 0.001


def group_trips_by_key(records: RecordsByService, as_of: datetime) -> DataFrame:
    """Deduplicate valid trips to one row per key, adding `trip_id`, `dateid`, `pickup_month` and a `copies` count."""
    # Duration and speed are cheaper to recompute than to shuffle.
    valid_df = filter_valid_trips(records, as_of).drop(*DURATION_AND_SPEED)
    return with_expressions(
        deduplicate_with_counts(valid_df, GROUPING_KEY), {**_MEASURES_AND_ID, **_DATES}
    )


def clean_trips(records: RecordsByService, as_of: datetime) -> DataFrame:
    """Return the valid trips whose key occurs exactly once.

    Rows with the same key may conflict and there is no way to tell which is correct, so all of them are dropped.
    """
    return group_trips_by_key(records, as_of).filter("copies = 1").drop("copies")


def get_fact_table(warehouse: Folder, service: Service) -> Table:
    """Return a service's fact table, partitioned by pickup month with files clustered by pickup date and zone.

    The pickup time is part of the key, so a trip never moves between partitions.
    """
    schema = StructType.fromDDL(f"{service.fact_schema}, pickup_month date")
    folder = warehouse / f"fct_{service.name}"
    return Table(
        folder,
        schema,
        "pickup_month",
        sort_by=("dateid", "pulocationid"),
        unique_by=service.id_column,
    )


def to_fact_schema(trips: DataFrame, service: Service, *extra: str) -> DataFrame:
    """Conform clean trips to the fact table's column names, order and types, followed by any `extra` columns."""
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in service.fact_columns.items()
    ]
    return trips.withColumnRenamed("trip_id", service.id_column).selectExpr(
        *cast_exprs, "pickup_month", *extra
    )


def get_valid_trips_with_dates(
    records: DataFrame, service: Service, as_of: datetime
) -> DataFrame:
    """Return valid trips, including duplicates, with `dateid` and `pickup_month` but without duration and speed."""
    valid_df = filter_valid_trips({service: records}, as_of).drop(*DURATION_AND_SPEED)
    # Adding zero normalises -0.0 to 0.0, as grouping by the key does.
    return with_expressions(valid_df, {**_DATES, "tip_amount": "tip_amount + 0D"})


def to_partitioned_fact(
    trips: DataFrame, service: Service, drop_repeats: bool = False
) -> DataFrame:
    """Convert trips with date columns to fact rows, range-partitioned to match the fact table's file layout.

    Ids and measures compress poorly and would nearly double the shuffle size, so they are computed after the shuffle.
    """
    partitioned_df = trips.repartitionByRange(*_RANGE_PARTITION_COLUMNS)
    if drop_repeats:
        partitioned_df = single_rows(
            partitioned_df, list(dict.fromkeys([*_RANGE_PARTITION_COLUMNS, *TRIP_KEY]))
        )
    return to_fact_schema(with_expressions(partitioned_df, _MEASURES_AND_ID), service)


def to_trip_schema(fact_df: DataFrame, service: Service) -> DataFrame:
    """Convert fact rows to the schema shared by all services, with `service`, `trip_id` and amounts as doubles."""
    double_casts = {
        name: f"CAST({name} AS double)"
        for name, dtype in fact_df.dtypes
        if dtype.startswith("decimal")
    }
    trips = fact_df.withColumnRenamed(service.id_column, "trip_id")
    return with_expressions(trips, {**double_casts, "service": repr(service.name)})


def fact_rows(records: DataFrame, service: Service, as_of: datetime) -> DataFrame:
    """Build fact rows from raw or staged records, checking for duplicates only within those records."""
    return to_fact_schema(clean_trips({service: records}, as_of), service)


def build_partitioned_fact_rows(
    records: DataFrame, service: Service, as_of: datetime
) -> DataFrame:
    """Build the same rows as `fact_rows`, using one shuffle to both co-locate duplicates and partition for writing.

    To avoid skew, hot keys (those duplicated even within a small sample) are dropped before the shuffle.
    Sampling does not affect the result: all other keys are still counted over the full input.
    """
    sample_counts = group_trips_by_key(
        {service: records.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)}, as_of
    )
    hot_keys = KeySet.of(sample_counts.filter("copies > 1"), TRIP_KEY)
    return to_partitioned_fact(
        hot_keys.remove(get_valid_trips_with_dates(records, service, as_of)),
        service,
        drop_repeats=True,
    )


def refresh_fact(
    warehouse: Folder, records: DataFrame, service: Service, as_of: datetime
) -> Table:
    """Rebuild a service's fact table from all its records. Surrogate keys are deterministic."""
    table = get_fact_table(warehouse, service)
    table.overwrite(build_partitioned_fact_rows(records, service, as_of), arranged=True)
    return table


def stored_fact(
    warehouse: Folder, data_dir: str, service: Service, as_of: datetime
) -> Table:
    """Return a service's fact table, building it from the raw records if it doesn't exist yet."""
    table = get_fact_table(warehouse, service)
    table.recover()
    if table.exists():
        return table
    return refresh_fact(
        warehouse, read_raw_trips(warehouse.spark, data_dir, service), service, as_of
    )


def drop_partition_column(fact_df: DataFrame) -> DataFrame:
    """Drop `pickup_month`, which is only used for partitioning."""
    return fact_df.drop("pickup_month")
