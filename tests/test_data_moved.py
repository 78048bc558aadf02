"""Tests for the shuffles, scans and writes that jobs perform, which determine their cost on large inputs."""

import re
from datetime import datetime, timedelta
from itertools import pairwise
from math import nan
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterhouse.operators import data_tests, key_set, lineage
from meterhouse.operators.key_set import KeySet
from meterhouse.plans.landing.jobs import load_warehouse_from_files
from meterhouse.plans.landing.staging import SOURCE_KEYS
from meterhouse.plans.quality.jobs import dq_rejected_trips
from meterhouse.plans.warehouse import facts
from meterhouse.plans.warehouse.facts import (
    build_partitioned_fact_rows,
    fact_rows,
    get_fact_table,
)
from meterhouse.plans.warehouse.jobs import fct_yellow_merge_reissues, warehouse_update
from meterhouse.services import SERVICES, YELLOW
from meterhouse.settings import AS_OF
from meterhouse.sources.table import FILE_COLUMN
from meterhouse.streaming.facts import merge_batch, get_tombstone_table
from tests.builders import (
    make_arrow_table,
    make_df,
    make_input_df,
    make_trip,
    write_parquet_file,
    write_tables,
)
from tests.compare import collect_sorted_rows, collect_sorted_values

HOURS = [datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(200)]


@pytest.fixture
def written(monkeypatch, capsys):
    """Capture the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def make_trips_df(spark, pickup_times, **overrides):
    return make_input_df(
        spark,
        YELLOW.raw_table,
        [make_trip(YELLOW, pickup, **overrides) for pickup in pickup_times],
    )


def find_shuffles_with_column(column, plans):
    """Return the input columns of each shuffle that includes the given column."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", "".join(plans)
    )
    return [
        columns
        for text in exchange_inputs
        if column in (columns := set(re.findall(r"(\w+)#", text)))
    ]


def find_shuffle_input_operators(column, plan):
    """Return the input operator of each shuffle that includes the given column, ignoring projections."""
    nodes = [
        node
        for node in re.findall(r"^\(\d+\) (\w+).*\n(.*)", plan, re.MULTILINE)
        if node[0] != "Project"
    ]
    return [
        child
        for (child, _), (name, details) in pairwise(nodes)
        if name == "Exchange" and f"{column}#" in details
    ]


@pytest.mark.parametrize(
    ("max_bytes", "words"),
    [(2**20, 1), (0, 2**20), (0, 2)],
    ids=["few", "many", "full filter"],
)
def test_key_set_membership_is_exact_at_any_size(
    spark, monkeypatch, as_if_large, max_bytes, words
):
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(key_set, "_WORD", f"pmod({key_set._WORD}, {words})")
    edge_case_keys = [(None, None), (None, 1.0), (1, nan), (1, -0.0), (1, -0.0)]
    keys = KeySet.of(
        make_df(
            spark, "a int, b double", edge_case_keys + [(a, 0.5) for a in range(60)]
        ),
        ["a", "b"],
    )
    matched = [(None, None), (None, 1.0), (1, nan), (1, 0.0), (7, 0.5), (7, 0.5)]
    unmatched = [(1, None), (2**40, 1.0), *[(a, 0.5) for a in range(60, 160)]]
    df = make_df(
        spark,
        "id int, a bigint, b double",
        [(i, *row) for i, row in enumerate(matched + unmatched)],
    )
    assert collect_sorted_values(keys.keep(df), "id") == list(range(len(matched)))
    assert collect_sorted_values(keys.remove(df), "id") == list(
        range(len(matched), len(matched + unmatched))
    )


def test_late_batch_shuffles_incoming_trips_once_and_no_existing_trips(
    spark, folder, as_if_large, written
):
    fact_table = get_fact_table(folder, YELLOW)
    tombstones = get_tombstone_table(folder, YELLOW)
    merge_batch(
        make_trips_df(spark, HOURS[:100]), 0, fact_table, tombstones, YELLOW, AS_OF
    )
    written.clear()
    merge_batch(
        make_trips_df(spark, HOURS[99:]), 1, fact_table, tombstones, YELLOW, AS_OF
    )
    (shuffled_columns,) = find_shuffles_with_column("tolls_amount", written)
    assert not shuffled_columns & {YELLOW.id_column, "trip_id", "mph"}
    assert (
        collect_sorted_values(fact_table.read(), "pickup_datetime")
        == HOURS[:99] + HOURS[100:]
    )


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["few repeats", "many repeats"])
def test_rewrite_preserves_file_ranges_when_one_task_reads_all_files(
    spark, folder, monkeypatch, request, as_if_large, max_bytes
):
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", max_bytes)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.minPartitionNum"))
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    fact_table = get_fact_table(folder, YELLOW)
    tombstones = get_tombstone_table(folder, YELLOW)
    duplicate_pickups = HOURS[::9]

    def collect_pickups_per_file():
        rows = collect_sorted_rows(
            fact_table.read(with_file=True), "pickup_datetime", FILE_COLUMN
        )
        return {
            frozenset(pickup for pickup, row_file in rows if row_file == file)
            for _, file in rows
        }

    merge_batch(make_trips_df(spark, HOURS), 0, fact_table, tombstones, YELLOW, AS_OF)
    before = collect_pickups_per_file()
    merge_batch(
        make_trips_df(spark, duplicate_pickups),
        1,
        fact_table,
        tombstones,
        YELLOW,
        AS_OF,
    )
    assert len(before) > 1 and collect_pickups_per_file() == {
        pickups.difference(duplicate_pickups) for pickups in before
    }
    assert collect_sorted_rows(fact_table.read()) == collect_sorted_rows(
        fact_rows(make_trips_df(spark, HOURS + duplicate_pickups), YELLOW, AS_OF)
    )


def test_large_duplicate_key_set_shuffles_only_candidate_duplicates(
    spark, tmp_path, monkeypatch, as_if_large, written
):
    monkeypatch.setattr(lineage, "size_in_bytes", lambda _: F.count("*") * 2**30)
    trips = [
        *(make_trip(YELLOW, hour) for hour in HOURS),
        make_trip(YELLOW, HOURS[0], tolls_amount=6.0),
        make_trip(YELLOW, minutes=0),
    ]
    rejected_df = dq_rejected_trips(spark, write_tables(tmp_path, yellow_trips=trips))
    assert collect_sorted_rows(rejected_df, "gate", "total_amount") == [
        ("time_order", 10),
        ("unique_key", 10),
        ("unique_key", 16),
    ]
    assert (
        find_shuffle_input_operators("tolls_amount", written[-1])
        == ["BroadcastHashJoin"] * 2
    )


def test_build_and_merge_shuffle_only_incoming_trips_once(
    spark, tmp_path, as_if_large, written
):
    reissues = [
        make_trip(YELLOW, HOURS[0], tolls_amount=6.0),
        make_trip(YELLOW, HOURS[-1]),
    ]
    data_dir = write_tables(
        tmp_path,
        yellow_trips=[make_trip(YELLOW, hour) for hour in HOURS],
        yellow_reissues=reissues,
    )
    merged_df = fct_yellow_merge_reissues(spark, data_dir)
    assert collect_sorted_rows(merged_df, "pickup_datetime", "tolls_amount") == [
        (hour, 6 * (hour == HOURS[0])) for hour in HOURS
    ]
    build_plan, _ = written
    (shuffled_columns,) = find_shuffles_with_column("tolls_amount", [build_plan])
    assert not shuffled_columns & {YELLOW.id_column, "trip_id", "mph"}
    assert len(re.findall(r"\(\d+\) Sort\b", build_plan)) == 1


@pytest.mark.parametrize("service", SERVICES, ids=str)
def test_drops_hot_keys_before_shuffle_and_duplicate_pairs_after(spark, service):
    hot_key_df = make_input_df(
        spark, service.raw_table, [make_trip(service, vendorid=None)]
    ).crossJoin(spark.range(30_000))
    duplicate_pair = [
        make_trip(service, HOURS[0], vendorid=None, tip_amount=tip)
        for tip in (0.0, -0.0)
    ]
    other_trips = [
        *duplicate_pair,
        make_trip(service, tip_amount=-0.0),
        make_trip(service, tip_amount=1.0),
        make_trip(service, total_amount=99.0),
    ]
    raw_df = hot_key_df.drop("id").union(
        make_input_df(spark, service.raw_table, other_trips)
    )
    with mock.patch.object(facts, "single_rows", wraps=facts.single_rows) as dedup_spy:
        partitioned_rows = collect_sorted_rows(
            build_partitioned_fact_rows(raw_df, service, AS_OF)
        )
    assert dedup_spy.call_args.args[0].count() == 4
    assert len(partitioned_rows) == 2 and repr(partitioned_rows) == repr(
        collect_sorted_rows(fact_rows(raw_df, service, AS_OF))
    )


def test_load_scans_valid_variant_records_once(spark, tmp_path, request, written):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.maxMetadataStringLength"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    trips = [make_trip(YELLOW, pickup) for pickup in (*HOURS[:3], AS_OF)]
    totals_df = load_warehouse_from_files(
        spark, write_tables(tmp_path, yellow_trips=trips), str(tmp_path / "100% a+b")
    )
    assert collect_sorted_rows(totals_df, "trips", "last_pickup") == [(3, HOURS[2])]
    assert sum("/raw_yellow/" in plan for plan in written) == 1
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "100% a+b/fct_yellow_waiting")),
        "pickup_datetime",
    ) == [AS_OF]
    loaded_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "100% a+b/raw_yellow")),
        "source_file",
        "source_path",
    )
    assert [file_name for file_name, _ in loaded_rows] == [
        record["source_file"] for record in trips
    ]
    assert all(
        f"/100% a+b/staging/{file_name}/" in path for file_name, path in loaded_rows
    )


def test_update_groups_each_fact_table_by_id_once_and_reports_failing_trips(
    spark, tmp_path
):
    trips = make_arrow_table(
        YELLOW.raw_table, [make_trip(YELLOW), make_trip(YELLOW, dolocationid=9)]
    ).drop(["source_file"])
    write_parquet_file(
        tmp_path / "files/yellow_tripdata_2024-06.parquet",
        trips.rename_columns(SOURCE_KEYS),
    )
    lookup_dir = write_tables(
        tmp_path / "lists",
        zone_csv_lines=list(enumerate(["id,borough,zone,area", "1,,,", "2,,,"])),
    )
    with mock.patch.object(
        data_tests, "_repeated", wraps=data_tests._repeated
    ) as duplicate_check_spy:
        summary_df = warehouse_update(
            spark, lookup_dir, files_dir=str(tmp_path / "files"), as_of=AS_OF
        )
    assert duplicate_check_spy.call_count == len(SERVICES)
    assert collect_sorted_rows(
        summary_df, "trips", "failed_tests", "failing_trips"
    ) == [(0, 0, 0), (2, 1, 1)]
