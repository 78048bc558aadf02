"""Tests for incremental warehouse updates from published files. The corrupt files and invalid values are synthetic."""

import io
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterhouse.expected import build_expected_sql
from meterhouse.plans.landing import jobs as landing
from meterhouse.plans.landing import to_facts
from meterhouse.plans.landing.staging import SOURCE_KEYS
from meterhouse.plans.reports.jobs import report_kpis, report_top_zones
from meterhouse.plans.warehouse import update
from meterhouse.plans.warehouse.jobs import CATCH_UP_TIMES, warehouse_update
from meterhouse.services import SERVICES, YELLOW
from meterhouse.settings import AS_OF
from meterhouse.sources.table import Table
from tests.builders import (
    NOON,
    make_arrow_table,
    make_df,
    stopped_at,
    make_trip,
    write_parquet_file,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)

DAY = timedelta(days=1)
ZONE_LINES = list(
    enumerate(
        [
            "id,borough,zone,area",
            "1,Queens,First,Boro Zone",
            "2,Nowhere,,",
            "1,Bronx,Again,",
            "x",
        ]
    )
)


class UpdateHarness:
    """Publishes yellow trip files to a download directory and updates a test warehouse from it."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.files = tmp_path / "downloads"
        self.warehouse = tmp_path / "warehouse"
        self.data_dir = write_tables(
            tmp_path / "lists", zone_csv_lines=ZONE_LINES, boroughs=[(4, "queens")]
        )

    def path(self, subdir):
        (self.files / subdir).mkdir(parents=True, exist_ok=True)
        return self.files / subdir / "yellow_tripdata_2024-06.parquet"

    def publish(self, subdir, *pickup_times, **column_overrides):
        table = make_arrow_table(
            YELLOW.raw_table, [make_trip(YELLOW, time) for time in pickup_times]
        ).drop(["source_file", *column_overrides])
        for name, values in column_overrides.items():
            table = table.append_column(name, pa.array(values))
        write_parquet_file(self.path(subdir), table.rename_columns(SOURCE_KEYS))

    def update(self, as_of, **options):
        summaries_df = warehouse_update(
            self.spark,
            self.data_dir,
            str(self.warehouse),
            str(self.files),
            as_of,
            **options,
        )
        return summaries_df.filter("service = 'yellow'").sort("as_of").collect()[-1]

    def read(self, table_name):
        return self.spark.read.parquet(str(self.warehouse / table_name))


@pytest.fixture
def site(spark, tmp_path):
    return UpdateHarness(spark, tmp_path)


def test_updates_ingest_new_files_quarantine_invalid_data_and_serve_reports(
    spark, site
):
    site.publish(
        "a",
        NOON,
        NOON + DAY,
        NOON + 9 * DAY,
        tip_amount=["0", "n/a", "0.0"],
        payment_type=["1", "CSH", "1"],
    )
    site.path("b").write_text("<html>Not found</html>")
    site.path("c").write_bytes(b"PAR1 and then nothing of use PAR1")
    first_summary = site.update(NOON + 2 * DAY)
    assert first_summary[2:9] == (1, 2, 3, 1, 1, 10, NOON)
    assert collect_sorted_values(site.read("raw_yellow_quarantine"), "bad_keys") == [
        ["payment_type", "tip_amount"]
    ]
    reasons = collect_sorted_values(
        site.read("updates/unreadable_files_yellow"), "reason"
    )
    assert reasons == ["broken_parquet_footer", "no_parquet_footer"]

    site.path("a").write_text("no later update may open this")
    site.publish("b", NOON - DAY, NOON + 3 * DAY, pulocationid=[1, 77])
    second_summary = site.update(NOON + 10 * DAY)
    assert second_summary[2:] == (2, 1, 5, 1, 3, 30, NOON + 9 * DAY, 1, 1, 1)
    (failing_trip,) = site.read("updates/failing_trips_yellow").collect()
    assert (failing_trip.pulocationid, list(map(tuple, failing_trip.failures))) == (
        77,
        [("pulocationid", "relationships")],
    )
    assert site.read("updates/test_results_yellow").count() == 2 * 35
    assert collect_sorted_rows(
        site.read("dim_zone_lookup"), "zone_name", "borough_id"
    ) == [(None, None), ("First", 4)]
    assert (
        dict(
            collect_sorted_rows(
                report_kpis(spark, str(site.warehouse)), "service", "trips"
            )
        )["yellow"]
        == 3
    )
    assert "First" in collect_sorted_values(
        report_top_zones(spark, str(site.warehouse)), "zone_name"
    )


def test_repeatedly_interrupted_update_recovers_without_data_loss_or_duplicates(site):
    site.publish("a", NOON, NOON + DAY, NOON + 9 * DAY, extra=["0", "", "0"])
    failure_points = [
        (to_facts, "load_new_trips"),
        (Table, "append"),
        (to_facts, "high_water_mark"),
        (update, "summarise"),
    ]
    for failure_point in failure_points:
        with stopped_at(*failure_point):
            site.update(NOON + 2 * DAY)
    assert site.update(NOON + 10 * DAY)[2:9] == (1, 0, 3, 1, 2, 20, NOON + 9 * DAY)


def test_update_reads_lookups_from_catalog_and_defaults_as_of_to_current_time(
    spark, site
):
    zones_df = make_df(
        spark,
        "location_id int, borough string, zone_name string, service_zone string",
        [(1, "Harbour")],
    )
    zones_df.write.saveAsTable("listed_zones")
    boroughs_df = make_df(
        spark,
        "borough_id int, borough string, lat double, lon double",
        [(9, "HARBOUR")],
    )
    boroughs_df.createOrReplaceGlobalTempView("listed_boroughs")
    site.publish("a", AS_OF + DAY, datetime.now() + DAY)
    summary = site.update(
        None,
        zones_table="default.listed_zones",
        boroughs_table="global_temp.listed_boroughs",
    )
    assert summary.last_pickup == AS_OF + DAY
    assert collect_sorted_rows(
        site.read("dim_zone_lookup"), "location_id", "borough_id"
    ) == [(1, 9)]


def test_kpi_report_runs_without_dimensions_but_zone_report_raises(spark, site):
    site.publish("a", NOON)
    landing.load_warehouse_from_files(
        spark, str(site.files), str(site.warehouse), replay=False
    )
    assert (
        dict(
            collect_sorted_rows(
                report_kpis(spark, str(site.warehouse)), "service", "trips"
            )
        )["yellow"]
        == 1
    )
    with pytest.raises(FileNotFoundError, match="warehouse_update"):
        report_top_zones(spark, str(site.warehouse))


def reference_cast(value, data_type):
    """Cast a source value to its declared type. Raise ValueError or OverflowError if the cast fails."""
    if (
        value is None
        or isinstance(value, datetime)
        or (data_type == "string" and isinstance(value, str))
    ):
        return value
    if data_type == "string" or (
        isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    ):
        raise ValueError(value)
    if data_type == "double":
        return float(value)
    int_value = int(Decimal(str(value)).to_integral_value(ROUND_HALF_UP))
    int_value.to_bytes(4 if data_type == "int" else 8, signed=True)
    return (
        datetime(1970, 1, 1) + timedelta(microseconds=int_value)
        if data_type == "timestamp_ntz"
        else int_value
    )


def reference_staging(files, service):
    """Return a service's typed records and counts of readable files, unreadable files, records and quarantined records."""
    staged_records, counts = [], Counter()
    for file in (
        file for file in files if file["source_file"].startswith(service.name)
    ):
        is_readable = file["content"].endswith(b"PAR1")
        counts["files" if is_readable else "unreadable"] += 1
        for record in (
            pq.read_table(io.BytesIO(file["content"])).to_pylist()
            if is_readable
            else []
        ):
            counts["records"] += 1
            raw_values = {
                name: record.get(SOURCE_KEYS.get(name, name))
                for name in service.raw_fields
            }
            try:
                staged_records.append(
                    {
                        name: reference_cast(raw_values[name], data_type)
                        for name, data_type in service.raw_fields.items()
                    }
                )
            except (ValueError, OverflowError):
                counts["quarantined"] += 1
    return staged_records, [
        counts[name] for name in ("files", "unreadable", "records", "quarantined")
    ]


def reference_summaries(data_dir, service, tmp_dir):
    """Yield the expected summary for each update: cleanse and validate new trips in DuckDB, then aggregate in Python."""
    files = pq.read_table(f"{data_dir}/published_files.parquet").to_pylist()
    seed_rows = sorted(
        run_sql(data_dir, build_expected_sql("seed_zone_csv")).fetchall(), reverse=True
    )
    lookup_tables = {
        "zone_lookup": {row[1]: row[1:] for row in seed_rows}.values(),
        "boroughs": pq.read_table(f"{data_dir}/boroughs.parquet").to_pylist(),
    }
    trips_with_borough_sql = f"""SELECT pickup_datetime, total_amount, borough_id FROM ({build_expected_sql("trips")})
                 LEFT JOIN ({build_expected_sql("zone_boroughs")}) ON location_id = pulocationid"""
    trips, failures, watermark = [], [], datetime(1900, 1, 1)
    for as_of in (*CATCH_UP_TIMES, AS_OF):
        staged_records, counts = reference_staging(
            [file for file in files if file["landed_at"] < as_of], service
        )
        pickup_col, dropoff_col = (
            f"{service.time_prefix}_{event}_datetime" for event in ("pickup", "dropoff")
        )
        new_records = [
            row
            for row in staged_records
            if row[pickup_col]
            and row[dropoff_col]
            and watermark < row[pickup_col]
            and row[dropoff_col] < as_of
        ]
        batch_dir = write_tables(
            tmp_dir / f"{service}-{as_of:%Y%m}",
            **{service.raw_table: new_records},
            **lookup_tables,
        )
        trips += run_sql(batch_dir, trips_with_borough_sql).fetchall()
        failures += run_sql(
            batch_dir, build_expected_sql("dq_failing_trips")
        ).fetchall()
        pickup_times, total_amounts, borough_ids = zip(*trips)
        watermark, failure_counts = max(pickup_times), (
            len({row[1:3] for row in failures}),
            len({row[4:] for row in failures}),
        )
        yield as_of, service.name, *counts, len(trips), sum(
            total_amounts
        ), watermark, borough_ids.count(None), *failure_counts


def test_history_replay_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    expected = [
        row
        for service in SERVICES
        for row in reference_summaries(data_dir, service, tmp_path)
    ]
    for _ in range(2):
        assert_same_rows(
            warehouse_update(spark, data_dir, str(tmp_path / "my warehouse")).collect(),
            expected,
        )
