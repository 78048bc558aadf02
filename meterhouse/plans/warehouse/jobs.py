"""Jobs that build and maintain the warehouse.

Jobs write to `out_dir`, or to a new temporary directory if none is given, and return the data they wrote.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.operators.lineage import checkpoint, checkpoint_and_measure
from meterhouse.operators.merge import upsert_changes
from meterhouse.plans.warehouse import catalog, codes, incremental, summaries
from meterhouse.plans.warehouse.build import build_warehouse, describe_warehouse
from meterhouse.plans.warehouse.cleansing import stage_raw
from meterhouse.plans.warehouse.facts import (
    fact_rows,
    get_fact_table,
    drop_partition_column,
    refresh_fact,
    stored_fact,
)
from meterhouse.plans.warehouse.star import (
    DerivedStarSchema,
    StoredStarSchema,
    build_combined_fact,
    open_star_schema,
    build_trip_detail,
)
from meterhouse.plans.warehouse.update import (
    is_updated,
    read_update_summaries,
    update_warehouse,
)
from meterhouse.services import GREEN, SERVICES, YELLOW, Service
from meterhouse.session import run_concurrently
from meterhouse.settings import AS_OF, now
from meterhouse.sources.folders import Folder, resolve_output_folder
from meterhouse.sources.inputs import read_input, read_raw_trips
from meterhouse.sources.replay import Replay
from meterhouse.sources.table import Table, store

# Cutoff years for loading history incrementally: one load per cutoff over the files named for earlier years,
# then a final load over all files. Once the table has caught up, pass no years to run a single load.
CATCH_UP_YEARS = (2023, 2025)

# Intermediate update times used when replaying published files, before the final update at the as-of time.
CATCH_UP_TIMES = (datetime(2023, 1, 15), datetime(2025, 1, 15))


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    full_refresh: bool = True,
) -> DataFrame:
    """Build, test and list all dimension and fact tables. An interrupted build resumes where it stopped.

    Without `full_refresh`, existing fact tables are loaded incrementally from their latest pickup time.
    """
    warehouse = resolve_output_folder(spark, out_dir)
    build_warehouse(data_dir, warehouse, as_of, full_refresh)
    return describe_warehouse(warehouse)


def warehouse_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    as_of: datetime | None = None,
    zone_csv: str | None = None,
    zones_table: str | None = None,
    boroughs_table: str | None = None,
    accept_lower_case: bool = False,
) -> DataFrame:
    """Ingest new monthly files and the seed, build dimensions, load and test both facts, and return the update history.

    Files are discovered recursively under `files_dir`, and `as_of` defaults to the current time. `data_dir` holds
    the boroughs, the knowledge graph and the seed, as `zone_csv_lines` or as the file `zone_csv`. Set `zones_table`
    or `boroughs_table` to read those lookups from catalog tables instead.

    Without `files_dir`, the history in the `published_files` table is replayed in several updates, each with the
    files that had landed by then. The replay ends at `as_of`, which in this case defaults to `AS_OF`.
    """
    warehouse = resolve_output_folder(spark, out_dir)
    if files_dir:
        updates = [(Folder(spark, files_dir), as_of or now())]
    else:
        updates = _replay_published(data_dir, warehouse, as_of or AS_OF)
    for landing_folder, update_time in updates:
        lookups = DerivedStarSchema(
            spark, data_dir, update_time, zones_table, boroughs_table
        )
        update_warehouse(
            landing_folder, warehouse, lookups, zone_csv, accept_lower_case
        )
    return read_update_summaries(warehouse)


def warehouse_query(
    spark: SparkSession, data_dir: str, sql: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a SQL query against the facts (`fct_yellow`, `fct_green`, their union `trips`) and the `dim_` dimensions."""
    catalog.create_temp_views(spark, open_star_schema(spark, data_dir, as_of))
    return spark.sql(sql)


def warehouse_register(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Register the tables of the built warehouse in `data_dir` in a catalog database and list them."""
    catalog.register_tables(Folder(spark, data_dir), database)
    return spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).filter("NOT isTemporary")


def fct_yellow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the yellow fact table from valid trips with a unique key and charges that reconcile to the total."""
    return drop_partition_column(
        _refresh(resolve_output_folder(spark, out_dir), data_dir, YELLOW, as_of).read()
    )


def fct_green(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the green fact table. Amounts are rounded to cents and must reconcile exactly."""
    return drop_partition_column(
        _refresh(resolve_output_folder(spark, out_dir), data_dir, GREEN, as_of).read()
    )


def fct_yellow_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    catch_up_years: Sequence[int] = CATCH_UP_YEARS,
) -> DataFrame:
    """Upsert the yellow trips picked up after the high watermark into the fact table."""
    return drop_partition_column(
        _load(
            resolve_output_folder(spark, out_dir),
            data_dir,
            YELLOW,
            as_of,
            catch_up_years,
        ).read()
    )


def fct_green_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    catch_up_years: Sequence[int] = CATCH_UP_YEARS,
) -> DataFrame:
    """Insert the green trips picked up after the high watermark into the fact table, leaving existing rows unchanged."""
    fact = _load(
        resolve_output_folder(spark, out_dir),
        data_dir,
        GREEN,
        as_of,
        catch_up_years,
        keep_stored=True,
    )
    return drop_partition_column(fact.read())


def fct_yellow_merge_reissues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert the trips from reissued monthly files into the yellow fact table."""
    fact = stored_fact(resolve_output_folder(spark, out_dir), data_dir, YELLOW, as_of)
    upsert_changes(
        fact, _read_reissued_trips(spark, data_dir, as_of), [YELLOW.id_column]
    )
    return drop_partition_column(fact.read())


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert reissued files into the yellow fact table and refresh its daily zone summary for the affected dates only."""
    warehouse = resolve_output_folder(spark, out_dir)
    fact = stored_fact(warehouse, data_dir, YELLOW, as_of)
    summary = summaries.get_daily_zone_table(warehouse, "yellow_daily_zones")
    if not summary.exists():
        summary.overwrite(summaries.compute_daily_zone_totals(fact.read()))
    batch = checkpoint(_read_reissued_trips(spark, data_dir, as_of))
    upsert_changes(fact, batch, [YELLOW.id_column])
    summaries.refresh_daily_zone_totals(summary, fact, batch)
    return summary.read().drop(summary.partition_by)


def audit_incremental_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    catch_up_years: Sequence[int] = CATCH_UP_YEARS,
) -> DataFrame:
    """Load the yellow fact table incrementally and return the trips that are missing or extra versus a full refresh."""
    fact = _load(
        resolve_output_folder(spark, out_dir), data_dir, YELLOW, as_of, catch_up_years
    )
    return incremental.find_incremental_drift(
        fact.read(), fact_rows(read_raw_trips(spark, data_dir, YELLOW), YELLOW, as_of)
    )


def backfill_late_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    catch_up_years: Sequence[int] = CATCH_UP_YEARS,
) -> DataFrame:
    """Load the green fact table incrementally, then backfill and return the valid late-arriving trips."""
    fact = _load(
        resolve_output_folder(spark, out_dir),
        data_dir,
        GREEN,
        as_of,
        catch_up_years,
        keep_stored=True,
    )
    return drop_partition_column(
        incremental.backfill(fact, read_raw_trips(spark, data_dir, GREEN), GREEN, as_of)
    )


def dim_code_lists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create the vendor, payment type, rate code and trip type views, and count trips per code."""
    return codes.count_code_usage(
        open_star_schema(spark, data_dir, as_of).trips(), codes.create_code_views(spark)
    )


def dim_append_new_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the code dimensions from the yellow files year by year, appending codes above the stored maximum."""
    table = codes.get_code_table(resolve_output_folder(spark, out_dir))
    staged_df = stage_raw(read_raw_trips(spark, data_dir, YELLOW), YELLOW)
    codes_by_year, years = checkpoint_and_measure(
        codes.get_codes_by_year(staged_df), F.collect_set("loaded_year")
    )
    for year in sorted(years):
        codes.append_new_codes(table, codes_by_year.filter(f"loaded_year = {year}"))
    return table.read()


def dim_borough(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boroughs_table: str | None = None,
) -> DataFrame:
    """Rebuild the borough dimension with coordinates from the knowledge graph. The lookup may be a catalog table."""
    boroughs = DerivedStarSchema(
        spark, data_dir, AS_OF, boroughs_table=boroughs_table
    ).borough_dimension()
    return store(boroughs, resolve_output_folder(spark, out_dir) / "dim_borough")


def dim_zone_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zones_table: str | None = None,
    boroughs_table: str | None = None,
) -> DataFrame:
    """Rebuild the zone dimension by matching each zone's free-text borough to the borough lookup.

    Either lookup can be read from a table in any of the session's catalogs instead of from `data_dir`.
    """
    zones = DerivedStarSchema(
        spark, data_dir, AS_OF, zones_table, boroughs_table
    ).zone_dimension()
    return store(zones, resolve_output_folder(spark, out_dir) / "dim_zone_lookup")


def trips_all_services(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the union of both fact tables with a `service` column."""
    return build_combined_fact(open_star_schema(spark, data_dir, as_of).trips())


def star_trip_detail(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every trip enriched with code descriptions and its pickup and dropoff zones and boroughs."""
    star = open_star_schema(spark, data_dir, as_of)
    return build_trip_detail(star.trips(), star.zone_boroughs(), star.boroughs())


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the dashboard totals by service, month and borough from the stored fact tables."""
    warehouse = resolve_output_folder(spark, out_dir)
    fact_tasks = [
        partial(stored_fact, warehouse, data_dir, service, as_of)
        for service in SERVICES
    ]
    run_concurrently(
        spark, [*fact_tasks, partial(dim_zone_lookup, spark, data_dir, warehouse.path)]
    )
    star = StoredStarSchema(warehouse)
    return store(
        summaries.compute_dashboard_totals(star.trips(), star.zone_boroughs()),
        warehouse / "dashboard_totals",
    )


def _refresh(
    warehouse: Folder, data_dir: str, service: Service, as_of: datetime
) -> Table:
    return refresh_fact(
        warehouse, read_raw_trips(warehouse.spark, data_dir, service), service, as_of
    )


def _load(
    warehouse: Folder,
    data_dir: str,
    service: Service,
    as_of: datetime,
    years: Sequence[int],
    keep_stored: bool = False,
) -> Table:
    table = get_fact_table(warehouse, service)
    raw_df = read_raw_trips(warehouse.spark, data_dir, service)
    catch_up_batches = [
        raw_df.filter(f"source_file < '{service.data_type}_{year}'")
        for year in sorted(years)
    ]
    for records in (*catch_up_batches, raw_df):
        incremental.load_new_trips(table, records, service, as_of, keep_stored)
    return table


def _replay_published(
    data_dir: str, warehouse: Folder, as_of: datetime
) -> Iterator[tuple[Folder, datetime]]:
    """Yield the download folder as of each pending update time. Each file lands in a subfolder named by its id."""
    downloads = warehouse / "downloads"
    files = read_input(warehouse.spark, data_dir, "published_files")
    arrivals = files.selectExpr("string(file_id)", "landed_at").collect()
    with warehouse.new_subfolder("_replay") as temp_folder:
        replay = Replay.of_files(
            files.select("file_id", "source_file", "content"), temp_folder
        )
        for update_time in [*(time for time in CATCH_UP_TIMES if time < as_of), as_of]:
            replay.deliver(
                [file_id for file_id, landed_at in arrivals if landed_at < update_time],
                downloads,
            )
            if not is_updated(warehouse, update_time):
                yield downloads, update_time


def _read_reissued_trips(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return fact_rows(read_input(spark, data_dir, "yellow_reissues"), YELLOW, as_of)
