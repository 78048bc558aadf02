"""End-to-end loads from landed records or loaded files into the fact tables."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.lineage import checkpoint, stash, temporary_checkpoints
from meterhouse.plans.landing import raw_load
from meterhouse.plans.landing.staging import (
    validate_records,
    get_quarantined_rows,
    get_staged_rows,
    get_staging_schema,
    clear_staged_payloads,
)
from meterhouse.plans.warehouse.facts import get_fact_table, refresh_fact
from meterhouse.plans.warehouse.incremental import high_water_mark, load_new_trips
from meterhouse.services import Service
from meterhouse.session import run_concurrently
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import FILE_COLUMN, Table, store


def build_fact_from_landing(
    landed: DataFrame, warehouse: Folder, service: Service, as_of: datetime
) -> None:
    """Rebuild a service's fact and quarantine tables from landed records, parsing each payload once."""
    validated_df = checkpoint(clear_staged_payloads(validate_records(landed, service)))
    store(
        get_quarantined_rows(validated_df, service),
        warehouse / f"quarantine_{service.name}",
    )
    refresh_fact(warehouse, get_staged_rows(validated_df, service), service, as_of)


def extend_fact_from_raw(
    warehouse: Folder,
    service: Service,
    as_of: datetime,
    accept_lower_case: bool = False,
) -> None:
    """Stage new runs of the raw table, quarantine their invalid records, and load the fact table incrementally.

    This is equivalent to passing every record ever staged to the load. Only records after the high watermark (the
    latest loaded pickup), such as future-dated trips, remain eligible, so only those are carried over in a pending
    table. Writing that table last marks the runs as processed; a retry before then reprocesses them.
    """
    raw_table = raw_load.raw_table(warehouse, service)
    fact_table = get_fact_table(warehouse, service)
    pending_table = _get_pending_table(warehouse, service)
    last_processed_run = next(
        filter(
            pending_table.has_whole_partition,
            sorted(map(int, pending_table.partitions()), reverse=True),
        ),
        0,
    )
    new_runs = {
        run_id: result
        for run_id, result in raw_load.get_completed_runs(raw_table).items()
        if run_id > last_processed_run
    }
    non_empty_runs = [run_id for run_id, result in new_runs.items() if result.loaded]

    def quarantine_invalid_records(run_id: int) -> None:
        # A scan reconstructs every variant before filtering, so read only the files that contain invalid records.
        invalid_metadata_df = raw_load.get_invalid_records(
            raw_table.read([run_id], with_file=True).drop("record"),
            service,
            accept_lower_case,
        )
        affected_files = invalid_metadata_df.agg(F.collect_set(FILE_COLUMN)).first()[0]
        invalid_df = raw_load.get_invalid_records(
            raw_table.read_files(affected_files), service, accept_lower_case
        )
        get_raw_quarantine_table(warehouse, service).write_partition(
            invalid_df.withColumn("reason", F.lit("bad_value")), run_id
        )

    with temporary_checkpoints(warehouse.spark):
        # Materialise the typed columns: they are read more than once and scan several times faster than variants.
        staged_df = stash(
            raw_load.stage_loaded_records(
                raw_table.read(non_empty_runs), service, accept_lower_case
            )
        )
        records_df = staged_df.unionByName(
            pending_table.read([last_processed_run]).drop(pending_table.partition_by)
        )
        load_fact = partial(load_new_trips, fact_table, records_df, service, as_of)
        run_concurrently(
            warehouse.spark,
            [
                load_fact,
                *(
                    partial(quarantine_invalid_records, run_id)
                    for run_id in non_empty_runs
                ),
            ],
        )
        if new_runs:
            watermark = timestamp_ntz_literal(high_water_mark(fact_table))
            pending_table.write_partition(
                records_df.filter(f"pickup_datetime > {watermark}"), max(new_runs)
            )


def get_raw_quarantine_table(warehouse: Folder, service: Service) -> Table:
    """Return the table that holds invalid raw records, unchanged, with their `bad_keys` and `reason`."""
    raw_table = raw_load.raw_table(warehouse, service)
    schema = StructType.fromDDL(f"reason string, {raw_table.schema.toDDL()}")
    return replace(
        raw_table,
        folder=warehouse / f"{raw_table.folder.name}_quarantine",
        schema=schema,
    )


def compute_daily_control_totals(trips: DataFrame) -> DataFrame:
    """Compute control totals per service and day for reconciling a load."""
    return trips.groupBy("service", "dateid").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_distance").alias("miles"),
        F.sum("passenger_count").alias("passengers"),
        F.expr("count_if(vendorid IS NULL) AS no_vendor"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def _get_pending_table(warehouse: Folder, service: Service) -> Table:
    schema = StructType.fromDDL(f"{get_staging_schema(service)}, load_run int")
    return Table(warehouse / f"fct_{service.name}_waiting", schema, "load_run")
