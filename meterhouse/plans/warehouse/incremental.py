"""Incremental loads for the fact tables.

A load processes only pickups after the table's high watermark, so its cost scales with the new data. The trade-off
is that late-arriving records are skipped; `find_incremental_drift` reports them and `backfill` inserts them.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.merge import insert_missing, upsert
from meterhouse.operators.repeats import deduplicate_with_counts
from meterhouse.plans.warehouse.cleansing import stage_raw
from meterhouse.plans.warehouse.facts import (
    TRIP_KEY,
    build_partitioned_fact_rows,
    fact_rows,
)
from meterhouse.services import Service
from meterhouse.sources.table import Table

# The watermark for an empty or missing table.
INITIAL_WATERMARK = datetime(1900, 1, 1)

_LOAD_METADATA_KEY = "load"


def high_water_mark(table: Table) -> datetime:
    """Return the latest stored pickup time, read from the most recent non-empty partition."""
    if table.exists():
        for month in reversed(table.partitions()):
            if (
                latest_pickup := table.read([month])
                .agg(F.max("pickup_datetime"))
                .first()[0]
            ):
                return latest_pickup
    return INITIAL_WATERMARK


def load_new_trips(
    table: Table,
    records: DataFrame,
    service: Service,
    as_of: datetime,
    keep_stored: bool = False,
) -> None:
    """Cleanse the records picked up strictly after the watermark as an independent batch and merge them by id.

    With `keep_stored`, the merge is insert-only. An interrupted load may leave a partial write that
    advances the watermark past unwritten trips. The starting watermark is therefore saved in the
    table's metadata and reused by later runs until the load completes.
    """
    table.recover()
    pending_load = table.folder.read_note(_LOAD_METADATA_KEY)
    if pending_load:
        watermark = datetime.fromisoformat(pending_load["mark"])
    else:
        watermark = high_water_mark(table)
        table.folder.write_note(_LOAD_METADATA_KEY, {"mark": watermark.isoformat()})

    after_watermark = f"pickup_datetime > {timestamp_ntz_literal(watermark)}"
    batch = build_partitioned_fact_rows(
        stage_raw(records, service).filter(after_watermark), service, as_of
    )
    # The pickup time is part of the key, so only existing trips after the watermark can match a new trip's id.
    recent_trips = table.read(
        [month for month in table.partitions() if month >= f"{watermark:%Y-%m}"],
        with_file=True,
    )
    merge = insert_missing if keep_stored else upsert
    merge(
        table,
        batch,
        [service.id_column],
        among=recent_trips.filter(after_watermark),
        arranged=True,
    )
    table.folder.write_note(_LOAD_METADATA_KEY, None)


def backfill(
    table: Table, records: DataFrame, service: Service, as_of: datetime
) -> DataFrame:
    """Insert and return the trips that a full refresh would produce but are missing from the table."""
    return insert_missing(
        table, fact_rows(records, service, as_of), [service.id_column]
    )


def find_incremental_drift(
    incremental_df: DataFrame, full_refresh_df: DataFrame
) -> DataFrame:
    """Return the trips found only in the full refresh ('lost') or only in the incremental load ('extra')."""
    columns = (*TRIP_KEY, "total_amount")
    combined_df = incremental_df.selectExpr(*columns, "true AS is_loaded").union(
        full_refresh_df.selectExpr(*columns, "false")
    )
    unmatched_df = deduplicate_with_counts(combined_df, TRIP_KEY).filter("copies = 1")
    return unmatched_df.selectExpr(
        *TRIP_KEY, "IF(is_loaded, 'extra', 'lost') AS drift", "total_amount"
    )
