"""Stateful aggregations over streams of raw records.

Spark keeps one state row per group, and the number of groups grows with the time range rather than with trip volume.
No watermark is therefore needed, and records are counted however late they arrive. After each micro-batch, the
changed groups are upserted with their new totals, so reprocessing a batch is idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.clock import start_of_hour
from meterhouse.functions.text import file_month, extract_file_year
from meterhouse.operators.merge import upsert
from meterhouse.plans.warehouse.cleansing import flag_invalid_trips, filter_valid_trips
from meterhouse.plans.warehouse.places import with_zone
from meterhouse.services import SERVICES, Service
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import Table
from meterhouse.streaming.inbox import drain, get_checkpoint_folder, read_inbox_stream

# Enough for a few million groups. Every micro-batch writes files for each state store partition, however small it is.
STATE_PARTITIONS = 16

# Alert when the fraction of invalid records exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5


def get_borough_hourly_table(warehouse: Folder) -> Table:
    """Return the table of trip counts and revenue per service, hour and pickup borough."""
    ddl = "service string, hour_start timestamp_ntz, borough_id bigint, trips bigint, revenue double, year int"
    return Table(
        warehouse / "borough_hourly",
        StructType.fromDDL(ddl),
        "year",
        sort_by=("hour_start",),
    )


def update_borough_hourly(
    inbox: Folder, warehouse: Folder, zone_boroughs: DataFrame, as_of: datetime
) -> None:
    """Aggregate new valid trips from both services into the hourly table. Trips are not deduplicated by key."""
    trips_df = filter_valid_trips(
        {service: read_inbox_stream(inbox, service.raw_table) for service in SERVICES},
        as_of,
    )
    totals = (
        with_zone(trips_df, "pulocationid", zone_boroughs, borough_id="borough_id")
        .groupBy(
            "service",
            F.expr(start_of_hour("pickup_datetime")).alias("hour_start"),
            "borough_id",
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("year", F.year("hour_start"))
    )
    key = ("service", "hour_start", "borough_id")
    _upsert_stream(
        totals,
        key,
        get_borough_hourly_table(warehouse),
        get_checkpoint_folder(warehouse, "borough_hourly"),
    )


def quality_table(warehouse: Folder, service: Service) -> Table:
    """Return a service's table of data quality metrics and alert flags per file and vendor."""
    ddl = """source_file string, vendorid int, records bigint, invalid bigint, missing_time bigint, late bigint,
                 alert boolean, year int"""
    return Table(
        warehouse / f"{service.name}_file_quality", StructType.fromDDL(ddl), "year"
    )


def update_quality_metrics(
    inbox: Folder, warehouse: Folder, service: Service, as_of: datetime
) -> None:
    """Count new records that fail validation, lack a timestamp or predate their file's month, and update the alerts."""
    metrics_df = (
        flag_invalid_trips(
            {service: read_inbox_stream(inbox, service.raw_table)}, as_of
        )
        .groupBy("source_file", "vendorid")
        .agg(
            F.count("*").alias("records"),
            F.count("gate").alias("invalid"),
            F.expr(
                "count_if(pickup_datetime IS NULL OR dropoff_datetime IS NULL) AS missing_time"
            ),
            F.count_if(
                F.col("pickup_datetime").cast("date") < file_month("source_file")
            ).alias("late"),
        )
        .withColumns(
            {
                "alert": F.expr(f"invalid * {ALERT_RATE_DENOMINATOR} > records"),
                "year": extract_file_year("source_file"),
            }
        )
    )
    checkpoint_dir = get_checkpoint_folder(warehouse, f"{service.name}_file_quality")
    _upsert_stream(
        metrics_df,
        ("source_file", "vendorid"),
        quality_table(warehouse, service),
        checkpoint_dir,
    )


def _upsert_stream(
    totals: DataFrame, key: Sequence[str], table: Table, checkpoint_dir: Folder
) -> None:
    drain(totals, lambda updates_df, _: upsert(table, updates_df, key), checkpoint_dir)
