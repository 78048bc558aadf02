"""Tests for file and record ingestion. All payloads and lines are synthetic, including the malformed ones."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from meterhouse.plans.landing import ingest, jobs, raw_load, staging
from meterhouse.services import YELLOW
from meterhouse.sources.folders import Folder
from tests.builders import (
    NOON,
    make_arrow_table,
    make_input_df,
    stopped_at,
    make_trip,
    write_parquet_file,
)
from tests.compare import collect_sorted_rows, collect_sorted_values

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


def examine_payloads(spark, payloads, **options):
    rows = [
        (record_id, "yellow_tripdata_2024-06.parquet", NOON, payload)
        for record_id, payload in enumerate(payloads)
    ]
    return (
        staging.validate_records(
            make_input_df(spark, "landed_records", rows), YELLOW, **options
        )
        .sort("record_id")
        .collect()
    )


def publish(folder, month, **overrides):
    """Write a one-trip file in the publisher's format: no source_file, source column names, double counts before June."""
    table = make_arrow_table(
        YELLOW.raw_table, [make_trip(YELLOW, month, **overrides)]
    ).drop(["source_file", "passenger_count"])
    column_mapping = staging.SOURCE_KEYS | (
        {"airport_fee": "airport_fee"} if month < JUNE else {}
    )
    table = table.rename_columns(column_mapping).append_column(
        "passenger_count", pa.array([1.6] if month < JUNE else [1])
    )
    write_parquet_file(folder / f"yellow_tripdata_{month:%Y-%m}.parquet", table)


def test_integer_fields_round_decimals_and_reject_invalid_values(spark):
    valid = {
        "1": 1,
        "1.0": 1,
        "1.6": 2,
        "2.5": 3,
        "-2.5": -3,
        '"1.5"': 2,
        "1e1": 10,
        "null": None,
    }
    invalid = [
        '"n/a"',
        '"12,50"',
        '"1e1"',
        '" 1"',
        '""',
        "true",
        "[1]",
        '{"a": 1}',
        "2147483648",
    ]
    rows = examine_payloads(
        spark, [f'{{"passenger_count": {value}}}' for value in (*valid, *invalid)]
    )
    assert [(row.passenger_count, row.reason) for row in rows[: len(valid)]] == [
        (expected, None) for expected in valid.values()
    ]
    assert {(row.reason, *row.bad_keys) for row in rows[len(valid) :]} == {
        ("bad_value", "passenger_count")
    }


def test_rejects_payload_that_is_not_a_single_json_object(spark):
    malformed = [
        None,
        "",
        "[]",
        "[{}]",
        "null",
        "1",
        '{"extra": 1',
        '{"extra": 1} x',
        "{},{}",
        '{"extra": NaN}',
    ]
    malformed += [
        '{"extra": 1}],"x":[2',
        '{"extra": 1}],"closed":true}',
        '],"items":[{"extra": 1}',
    ]
    assert {
        (row.reason, *row.bad_keys) for row in examine_payloads(spark, malformed)
    } == {("not_an_object",)}


def test_keys_are_case_sensitive_by_default(spark):
    payloads = ['{"airport_fee": 1.25, "VendorID": 2, "nested": {"Airport_fee": 9}}']
    (strict,), (lenient,) = examine_payloads(spark, payloads), examine_payloads(
        spark, payloads, accept_lower_case=True
    )
    assert (
        strict.airport_fee,
        strict.vendorid,
        lenient.airport_fee,
        lenient.vendorid,
    ) == (None, 2, 1.25, 2)


def test_each_file_is_loaded_exactly_once_despite_interruption(spark, folder, tmp_path):
    download_dir = tmp_path / "my downloads"
    table = raw_load.raw_table(folder, YELLOW)

    def load():
        return raw_load.load_new_files(Folder(spark, str(download_dir)), YELLOW, table)

    publish(download_dir, MAY)
    (download_dir / "yellow_notes.txt").write_text("not a monthly file")
    assert load() == ["yellow_tripdata_2024-05.parquet"]
    publish(download_dir, JUNE)
    with stopped_at(Folder, "write_note"):
        load()
    assert raw_load.read_loaded_records(table).count() == 1

    assert (load(), load()) == (["yellow_tripdata_2024-06.parquet"], [])
    assert collect_sorted_rows(
        raw_load.read_loaded_records(table), "load_run", "source_file"
    ) == [
        (1, "yellow_tripdata_2024-05.parquet"),
        (2, "yellow_tripdata_2024-06.parquet"),
    ]


@pytest.mark.parametrize(
    ("accept_lower_case", "expected"),
    [(False, [(JUNE.date(), 1)]), (True, [(MAY.date(), 2), (JUNE.date(), 1)])],
)
def test_files_with_schema_drift_load_into_one_fact_table(
    spark, tmp_path, accept_lower_case, expected
):
    for month in (MAY, JUNE):
        publish(tmp_path / YELLOW.data_type, month, airport_fee=1.25)
    totals_df = jobs.load_warehouse_from_files(
        spark, str(tmp_path), replay=False, accept_lower_case=accept_lower_case
    )
    assert collect_sorted_rows(totals_df, "dateid", "passengers") == expected


def test_reingesting_month_overwrites_only_its_partition(spark, folder):
    def run_ingest(first_month, *pickup_times):
        raw_df = make_input_df(
            spark, YELLOW.raw_table, [make_trip(YELLOW, time) for time in pickup_times]
        )
        return collect_sorted_rows(
            ingest.ingest_months(raw_df, folder, YELLOW, first_month, JUNE.date()),
            "file_month",
            "status",
        )

    assert [status for _, status in run_ingest(date(2024, 4, 1), MAY, JUNE, JUNE)] == [
        "missing",
        "ok",
        "ok",
    ]
    assert run_ingest(JUNE.date(), MAY, MAY, JUNE) == [(JUNE.date(), "ok")]
    assert collect_sorted_values(
        ingest.get_ingested_table(folder, YELLOW).read(), "file_month"
    ) == [MAY.date(), JUNE.date()]


def test_month_missing_from_input_is_cleared_and_other_months_are_preserved(
    spark, folder
):
    april = datetime(2024, 4, 1)
    table = ingest.get_ingested_table(folder, YELLOW)
    raw_df = make_input_df(
        spark,
        YELLOW.raw_table,
        [make_trip(YELLOW, time) for time in (april, MAY, JUNE)],
    )
    ingest.ingest_months(raw_df, folder, YELLOW, april.date(), JUNE.date())
    rerun_df = ingest.ingest_months(
        raw_df.filter("source_file NOT LIKE '%-05%'"),
        folder,
        YELLOW,
        MAY.date(),
        JUNE.date(),
    )
    assert collect_sorted_rows(rerun_df, "file_month", "row_count", "status") == [
        (MAY.date(), 0, "missing"),
        (JUNE.date(), 1, "ok"),
    ]
    assert collect_sorted_values(table.read(), "file_month") == [
        april.date(),
        JUNE.date(),
    ]


def test_rejects_input_with_schema_mismatch(spark):
    raw_df = make_input_df(spark, YELLOW.raw_table, []).drop("extra")
    with pytest.raises(
        ingest.SchemaMismatch,
        match="vendorid is string but should be int; extra is missing",
    ):
        ingest.check_schema(
            raw_df.withColumn("vendorid", raw_df.vendorid.cast("string")), YELLOW
        )


def test_builds_sync_plan_from_download_directory(spark, folder, tmp_path):
    download_dir = tmp_path / "downloads"
    sizes_csv = tmp_path / "sizes.csv"
    (download_dir / YELLOW.data_type).mkdir(parents=True)
    paths = [
        f"{YELLOW.data_type}/yellow_tripdata_2025-0{month}.parquet"
        for month in (1, 2, 3)
    ]
    for path, size in zip(paths, (2000, 1500, 0)):
        (download_dir / path).write_bytes(bytes(size))
    sizes_csv.write_text(
        "file_path,remote_bytes\n" + "".join(f"{path},2000\n" for path in paths)
    )

    jobs.files_list_downloads(spark, str(download_dir), folder.path, str(sizes_csv))
    plan = collect_sorted_rows(
        jobs.files_sync_plan(spark, folder.path, [YELLOW.data_type], years_back=1),
        "file_month",
        "status",
    )
    assert [status for _, status in plan] == ["missing"] * 9 + [
        "present",
        "refetch",
        "refetch",
        "missing",
    ]
    assert jobs.files_inventory(spark, folder.path).first().suspect_files == [
        "yellow_tripdata_2025-03.parquet"
    ]


def test_seeds_csv_file_and_quarantines_malformed_lines(spark, folder, tmp_path):
    lines = [
        "id,borough,zone,area",
        '1,"A, ""B""",, N/A ',
        "",
        "two,a,b,c",
        "3,a,b",
        '4,"a,b,c',
    ]
    (tmp_path / "zones.csv").write_bytes("\r\n".join(lines).encode())
    zones_df = jobs.seed_zone_csv(
        spark, str(tmp_path), folder.path, csv_file="zones.csv"
    )
    assert collect_sorted_rows(zones_df) == [(2, 1, 'A, "B"', None, " N/A ")]
    assert collect_sorted_values(
        spark.read.parquet(str(Path(folder.path, "zone_seed_bad_lines"))), "line_no"
    ) == [4, 5, 6]
