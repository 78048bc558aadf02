"""Ingestion jobs for files and records.

Jobs write to `out_dir`, or to a new temporary folder if none is given.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.frames import union_all
from meterhouse.plans.landing import files, raw_load, seed, staging
from meterhouse.plans.landing.drift import detect_schema_drift
from meterhouse.plans.landing.ingest import ingest_months
from meterhouse.plans.landing.to_facts import (
    build_fact_from_landing,
    compute_daily_control_totals,
    extend_fact_from_raw,
)
from meterhouse.plans.warehouse.facts import clean_trips
from meterhouse.plans.warehouse.star import StoredStarSchema
from meterhouse.services import GREEN, SERVICES, YELLOW, Service
from meterhouse.session import run_concurrently
from meterhouse.settings import AS_OF
from meterhouse.sources.downloads import list_downloads
from meterhouse.sources.folders import Folder, resolve_output_folder
from meterhouse.sources.inputs import (
    get_input_path,
    read_input,
    read_raw_tables,
    read_raw_trips,
)
from meterhouse.sources.replay import Replay
from meterhouse.sources.table import store

log = logging.getLogger(__name__)

# When raw tables are replayed as files, those named for this year or later arrive in the second batch.
SECOND_DELIVERY_YEAR = 2024


def files_list_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    remote_sizes_csv: str | None = None,
) -> DataFrame:
    """Write a listing of the download folder `data_dir` to the `landed_files` table that the other file jobs read.

    `remote_sizes_csv` has a header and two columns: `<data type>/<name>` and the size reported by the publisher.
    """
    reader = spark.read.schema("file_path string, remote_bytes bigint").options(
        header=True, mode="FAILFAST"
    )
    listing_df = list_downloads(
        Folder(spark, data_dir),
        reader.csv(remote_sizes_csv) if remote_sizes_csv else None,
    )
    return store(
        listing_df,
        Folder(
            spark,
            get_input_path(resolve_output_folder(spark, out_dir).path, "landed_files"),
        ),
    )


def files_sync_plan(
    spark: SparkSession,
    data_dir: str,
    data_types: Sequence[str] = files.DATA_TYPES,
    years_back: int = 5,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report whether each monthly file in the last `years_back` years is present, missing or must be refetched."""
    plan_df = files.build_sync_plan(
        read_input(spark, data_dir, "landed_files"),
        data_types,
        years_back,
        as_of.date(),
    )
    log.info("Files per status: %s", dict(plan_df.groupBy("status").count().collect()))
    return plan_df


def files_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the download folder per data type, and list the files too small to be valid."""
    return files.build_file_inventory(read_input(spark, data_dir, "landed_files"))


def files_load_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile each downloaded taxi file against the raw and fact rows loaded from it."""
    raw_tables = read_raw_tables(spark, data_dir)
    return files.reconcile_loads(
        read_input(spark, data_dir, "landed_files"),
        raw_tables.values(),
        clean_trips(raw_tables, as_of),
    )


def ingest_month_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    services: Sequence[Service] = SERVICES,
    first_month: date = date(2021, 1, 1),
    last_month: date = date(2025, 3, 1),
) -> DataFrame:
    """Store a range of monthly files as typed Parquet by service and month, and validate each month."""
    folder = resolve_output_folder(spark, out_dir)

    def ingest_service(service: Service) -> DataFrame:
        raw_df = spark.read.parquet(get_input_path(data_dir, service.raw_table))
        return ingest_months(raw_df, folder, service, first_month, last_month)

    return union_all(
        run_concurrently(
            spark, [partial(ingest_service, service) for service in services]
        )
    )


def load_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replay: bool = True
) -> DataFrame:
    """Load each monthly Parquet file exactly once into its service's raw variant table, and list the loaded files.

    With `replay`, the files are generated from the raw tables in `data_dir` and arrive in two batches, followed
    by a final run that should load nothing. Otherwise, `data_dir` holds the files as they were published,
    at the top level or in subfolders.
    """
    folder = resolve_output_folder(spark, out_dir)

    def load_service(service: Service) -> DataFrame:
        return raw_load.describe_loads(
            _load_files(data_dir, folder, service, replay), service
        )

    return union_all(
        run_concurrently(
            spark, [partial(load_service, service) for service in SERVICES]
        )
    )


def load_warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    replay: bool = True,
    accept_lower_case: bool = False,
) -> DataFrame:
    """Load new monthly files like `load_raw_files`, update both fact tables incrementally, and return daily totals.

    Invalid records are quarantined. `warehouse_update` does the same, and also refreshes dimensions and tests.
    """
    warehouse = resolve_output_folder(spark, out_dir)

    def load_service(service: Service) -> None:
        _load_files(data_dir, warehouse, service, replay)
        extend_fact_from_raw(warehouse, service, as_of, accept_lower_case)

    run_concurrently(spark, [partial(load_service, service) for service in SERVICES])
    return compute_daily_control_totals(StoredStarSchema(warehouse).trips())


def stage_yellow_records(
    spark: SparkSession, data_dir: str, accept_lower_case: bool = False
) -> DataFrame:
    """Parse the landed yellow records into typed staging rows, excluding invalid records."""
    return _stage(spark, data_dir, YELLOW, accept_lower_case)


def stage_green_records(
    spark: SparkSession, data_dir: str, accept_lower_case: bool = False
) -> DataFrame:
    """Parse the landed green records into typed staging rows, excluding invalid records."""
    return _stage(spark, data_dir, GREEN, accept_lower_case)


def quarantine_landed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid landed records with their payloads unchanged, and return the rejection reason for each."""
    landed_df = read_input(spark, data_dir, "landed_records")
    invalid_df = union_all(
        staging.get_quarantined_rows(
            staging.validate_records(landed_df, service), service
        )
        for service in SERVICES
    )
    quarantined_df = store(
        invalid_df.hint("rebalance"),
        resolve_output_folder(spark, out_dir) / "quarantine",
    )
    return quarantined_df.select("record_id", "source_file", "reason", "bad_keys")


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per file: the keys in its records, their value types, and which keys are new."""
    return detect_schema_drift(read_input(spark, data_dir, "landed_records"))


def build_warehouse_from_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build both fact tables from landed records, quarantining invalid ones, and return daily totals."""
    warehouse = resolve_output_folder(spark, out_dir)
    landed_df = read_input(spark, data_dir, "landed_records")
    run_concurrently(
        spark,
        [
            partial(build_fact_from_landing, landed_df, warehouse, service, as_of)
            for service in SERVICES
        ],
    )
    return compute_daily_control_totals(StoredStarSchema(warehouse).trips())


def seed_zone_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_file: str | None = None,
) -> DataFrame:
    """Load the zone list from CSV lines into a typed table, and store malformed lines separately.

    Lines are read from `csv_file` within `data_dir` if given, otherwise from the `zone_csv_lines` table.
    """
    return seed.load_seed(resolve_output_folder(spark, out_dir), data_dir, csv_file)


def _load_files(
    data_dir: str, warehouse: Folder, service: Service, replay: bool
) -> DataFrame:
    """Load a service's new files, and return all records loaded so far."""
    table = raw_load.raw_table(warehouse, service)
    for staging_folder in (
        _replay_file_batches(data_dir, warehouse, service)
        if replay
        else [Folder(warehouse.spark, data_dir)]
    ):
        loaded_paths = raw_load.load_new_files(staging_folder, service, table)
        log.info("Loaded %d new %s files", len(loaded_paths), service.name)
    return raw_load.read_loaded_records(table)


def _replay_file_batches(
    data_dir: str, warehouse: Folder, service: Service
) -> Iterator[Folder]:
    """Yield the staging folder three times: with a raw table's older files, with all files, and then unchanged."""
    staging_folder = warehouse / "staging"
    source_df = raw_load.to_source_column_names(
        read_raw_trips(warehouse.spark, data_dir, service)
    )
    with warehouse.new_subfolder("_replay") as temp_folder:
        replay = Replay.of(
            source_df.hint("rebalance", "source_file"),
            "source_file",
            temp_folder / service.raw_table,
        )
        all_files = replay.pending()
        older_files = [
            name
            for name in all_files
            if name < f"{service.data_type}_{SECOND_DELIVERY_YEAR}"
        ]
        for batch in (older_files, all_files, []):
            replay.deliver(batch, staging_folder)
            yield staging_folder


def _stage(
    spark: SparkSession, data_dir: str, service: Service, accept_lower_case: bool
) -> DataFrame:
    validated_df = staging.validate_records(
        read_input(spark, data_dir, "landed_records"), service, accept_lower_case
    )
    return staging.get_staged_rows(validated_df, service, "record_id")
