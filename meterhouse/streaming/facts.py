"""Maintain a fact table from a stream of raw records, either skipping or merging late-arriving data."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.operators.frames import union_all, with_expressions
from meterhouse.operators.key_set import KeySet
from meterhouse.operators.lineage import checkpoint
from meterhouse.operators.merge import upsert
from meterhouse.operators.repeats import deduplicate_with_counts
from meterhouse.plans.warehouse.facts import (
    TRIP_ID,
    to_partitioned_fact,
    get_valid_trips_with_dates,
    get_fact_table,
)
from meterhouse.plans.warehouse.incremental import load_new_trips
from meterhouse.services import Service
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import FILE_COLUMN, Table
from meterhouse.streaming.inbox import drain, get_checkpoint_folder, read_inbox_stream

_COMMITTED_BATCH_METADATA_KEY = "settled_batch"


def load_after_watermark(
    inbox: Folder, warehouse: Folder, service: Service, as_of: datetime
) -> None:
    """Incrementally load each micro-batch, skipping trips picked up at or before the latest stored pickup time."""
    fact_table = get_fact_table(warehouse, service)
    drain(
        read_inbox_stream(inbox, service.raw_table),
        lambda batch_df, _: load_new_trips(fact_table, batch_df, service, as_of),
        get_checkpoint_folder(warehouse, f"fct_{service.name}"),
    )


def load_with_late_arrivals(
    inbox: Folder, warehouse: Folder, service: Service, as_of: datetime
) -> None:
    """Merge each micro-batch so the fact table matches a full refresh of all data so far, regardless of arrival order."""
    fact_table = get_fact_table(warehouse, service)
    tombstone_table = get_tombstone_table(warehouse, service)
    drain(
        read_inbox_stream(inbox, service.raw_table),
        lambda batch_df, batch_id: merge_batch(
            batch_df, batch_id, fact_table, tombstone_table, service, as_of
        ),
        get_checkpoint_folder(warehouse, f"fct_{service.name}"),
    )


def get_tombstone_table(warehouse: Folder, service: Service) -> Table:
    """Return the table of trip IDs seen more than once, partitioned by pickup month like the fact table."""
    schema = StructType.fromDDL(f"{service.id_column} string, pickup_month date")
    return Table(warehouse / f"fct_{service.name}_withdrawn", schema, "pickup_month")


def merge_batch(
    batch_df: DataFrame,
    batch_id: int,
    fact_table: Table,
    tombstone_table: Table,
    service: Service,
    as_of: datetime,
) -> None:
    """Insert the batch's trips with new keys, and permanently remove trips whose key is duplicated.

    A duplicate may arrive years later, so no watermark could safely evict a key from Spark's state store. Instead,
    the fact table tracks the keys seen once, and only the few duplicate keys are stored in the tombstone table.

    Duplicate detection uses only the IDs. Full rows are shuffled once, and only if they are inserted.
    """
    trip_id = service.id_column
    trips = with_expressions(
        get_valid_trips_with_dates(batch_df, service, as_of), {trip_id: TRIP_ID}
    )
    months = trips.agg(F.collect_set("pickup_month")).first()[0]
    fact_table.recover()
    existing_keys = fact_table.read(months, with_file=True).select(
        trip_id, "pickup_month", FILE_COLUMN
    )
    duplicate_keys = KeySet.of(
        _find_duplicate_ids([trips, existing_keys], trip_id), [trip_id, "pickup_month"]
    )
    existing_duplicates = checkpoint(duplicate_keys.keep(existing_keys))

    # Commit tombstones once, before the fact table changes, or a retried batch would treat its own rows as duplicates.
    if tombstone_table.folder.read_note(_COMMITTED_BATCH_METADATA_KEY) != batch_id:
        tombstone_table.append(duplicate_keys.keys)
        tombstone_table.folder.write_note(_COMMITTED_BATCH_METADATA_KEY, batch_id)

    tombstones = tombstone_table.read(months).selectExpr(trip_id, "true AS is_repeated")
    inserts = to_partitioned_fact(
        KeySet.of(tombstones, [trip_id]).remove(trips).drop(trip_id), service
    )
    changes = union_all([inserts, tombstones])
    upsert(
        fact_table,
        changes,
        [trip_id],
        existing_duplicates,
        delete_if="is_repeated IS NOT NULL",
        all_match=True,
        arranged=True,
    )


def _find_duplicate_ids(dfs: Iterable[DataFrame], trip_id: str) -> DataFrame:
    """Return the IDs that occur more than once in the union of `dfs`, with their pickup month.

    The hex IDs are compared as binary, which halves their size.
    """
    ids = union_all(
        df.selectExpr(f"unhex({trip_id}) AS id", "pickup_month") for df in dfs
    )
    duplicates = deduplicate_with_counts(ids, ["id", "pickup_month"]).filter(
        "copies > 1"
    )
    return duplicates.selectExpr(f"lower(hex(id)) AS {trip_id}", "pickup_month")
