"""Streaming jobs that process incoming files and return the table they maintain in `out_dir`.

With `replay`, the tables in `data_dir` are treated as historical data: they are delivered to `<out_dir>/inbox` in
batches of whole years, oldest first, and the stream catches up after each batch, as it would on a schedule. Otherwise,
`data_dir` is the inbox itself, with one subfolder per table, and each call processes only the new files.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import extract_file_year
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.plans.warehouse.facts import get_fact_table, drop_partition_column
from meterhouse.plans.warehouse.star import DerivedStarSchema
from meterhouse.services import GREEN, SERVICES, YELLOW
from meterhouse.session import run_concurrently
from meterhouse.settings import AS_OF
from meterhouse.sources.folders import Folder, resolve_output_folder
from meterhouse.sources.inputs import read_input
from meterhouse.sources.replay import Replay
from meterhouse.streaming import facts, totals
from meterhouse.streaming.inbox import with_state_partitions
from meterhouse.streaming.staging import StagingArea


def stream_stage_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replay: bool = True
) -> DataFrame:
    """Stage incoming landed records exactly once and return reconciliation counts per source file."""
    staging_area = StagingArea(resolve_output_folder(spark, out_dir))
    for inbox in _iter_inbox_batches(
        data_dir, ["landed_records"], staging_area.warehouse, replay
    ):
        staging_area.stage_arrivals(inbox)
    return staging_area.describe()


def stream_fct_green(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    replay: bool = True,
) -> DataFrame:
    """Incrementally load the green fact table from incoming files, one year of files at a time."""
    warehouse = resolve_output_folder(spark, out_dir)
    for inbox in _iter_inbox_batches(
        data_dir, [GREEN.raw_table], warehouse, replay, years=1
    ):
        facts.load_after_watermark(inbox, warehouse, GREEN, as_of)
    return drop_partition_column(get_fact_table(warehouse, GREEN).read())


def stream_fct_yellow_late_safe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    replay: bool = True,
) -> DataFrame:
    """Incrementally load the yellow fact table, keeping late-arriving trips and retracting duplicated keys."""
    warehouse = resolve_output_folder(spark, out_dir)
    for inbox in _iter_inbox_batches(data_dir, [YELLOW.raw_table], warehouse, replay):
        facts.load_with_late_arrivals(inbox, warehouse, YELLOW, as_of)
    return drop_partition_column(get_fact_table(warehouse, YELLOW).read())


def stream_borough_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    replay: bool = True,
    state_partitions: int = totals.STATE_PARTITIONS,
) -> DataFrame:
    """Update hourly trip counts and revenue per service and pickup borough as both services' files arrive.

    The zone and borough lookup tables are read from `data_dir`, even when it is used as the inbox.
    """
    warehouse = resolve_output_folder(spark, out_dir)
    zone_boroughs = prepare_lookup(
        DerivedStarSchema(spark, data_dir, as_of).zone_boroughs()
    )
    for inbox in _iter_inbox_batches(
        data_dir, [service.raw_table for service in SERVICES], warehouse, replay
    ):
        totals.update_borough_hourly(
            with_state_partitions(inbox, state_partitions),
            warehouse,
            zone_boroughs,
            as_of,
        )
    return totals.get_borough_hourly_table(warehouse).read().drop("year")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    replay: bool = True,
    state_partitions: int = totals.STATE_PARTITIONS,
) -> DataFrame:
    """Monitor incoming yellow records and flag each file and vendor whose invalid rate exceeds the alert threshold."""
    warehouse = resolve_output_folder(spark, out_dir)
    for inbox in _iter_inbox_batches(data_dir, [YELLOW.raw_table], warehouse, replay):
        totals.update_quality_metrics(
            with_state_partitions(inbox, state_partitions), warehouse, YELLOW, as_of
        )
    return totals.quality_table(warehouse, YELLOW).read().drop("year")


def _iter_inbox_batches(
    data_dir: str,
    tables: Sequence[str],
    warehouse: Folder,
    replay: bool,
    years: int = 2,
) -> Iterator[Folder]:
    """Yield the inbox once per batch of new files. Replayed rows are batched by the year in their file name."""
    spark = warehouse.spark
    inbox = warehouse / "inbox"
    if not replay:
        yield Folder(spark, data_dir)
        return

    def prepare_replay(table: str, pending_dir: Folder) -> Replay:
        year = extract_file_year("source_file")
        df = read_input(spark, data_dir, table).withColumn(
            "first_year", year - year % years
        )
        return Replay.of(df, "first_year", pending_dir / table)

    with warehouse.new_subfolder("_replay") as temp_dir:
        sources = run_concurrently(
            spark, [partial(prepare_replay, table, temp_dir) for table in tables]
        )
        for batch_name in sorted(
            {name for source in sources for name in source.pending()}, key=int
        ):
            for table, source in zip(tables, sources):
                source.deliver(
                    {batch_name}.intersection(source.pending()), inbox / table
                )
            yield inbox
