"""Tests for streaming jobs on a real inbox directory: late files, duplicate keys and restarts after a failure."""

import os
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from meterhouse.services import GREEN, YELLOW
from meterhouse.sources.folders import prepare_checkpoint_root
from meterhouse.streaming import facts, inbox, jobs, staging, totals
from tests.builders import (
    NOON,
    make_arrow_table,
    make_trip,
    write_parquet_file,
    write_tables,
)
from tests.compare import collect_sorted_rows, collect_sorted_values

LONG_AGO = datetime(2021, 2, 3, 4, 5)
LATER = datetime(2025, 1, 2)


class StreamingHarness:
    """Writes files to an inbox directory and runs the streaming jobs that load them into a test warehouse."""

    def __init__(self, spark, tmp_path, monkeypatch):
        self.spark = spark
        self.monkeypatch = monkeypatch
        self.numbers = count()
        self.inbox = tmp_path / "inbox"
        self.out_dir = str(tmp_path / "warehouse")

    def drop(self, table_name, *rows):
        path = self.inbox / table_name / f"{next(self.numbers)}.parquet"
        write_parquet_file(path, make_arrow_table(table_name, rows))
        return path

    def run(self, job):
        return job(self.spark, str(self.inbox), self.out_dir, replay=False)

    def run_with_a_stop(self, job, module):
        """Fail the job after it writes a batch but before it commits the checkpoint, then restart it."""

        def process_with_failure(stream_df, on_batch, checkpoint_dir, **options):
            def write_batch_then_fail(batch_df, batch_id):
                on_batch(batch_df, batch_id)
                raise RuntimeError("stopped by the test")

            inbox.drain(stream_df, write_batch_then_fail, checkpoint_dir, **options)

        with self.monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(module, "drain", process_with_failure)
            self.run(job)
        return self.run(job)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return StreamingHarness(spark, tmp_path, monkeypatch)


def test_incremental_stream_skips_late_trips_and_writes_no_duplicates(feed):
    assert feed.run(jobs.stream_fct_green).isEmpty()
    feed.drop(GREEN.raw_table, make_trip(GREEN))
    assert collect_sorted_values(
        feed.run(jobs.stream_fct_green), "pickup_datetime"
    ) == [NOON]
    feed.drop(
        GREEN.raw_table,
        make_trip(GREEN),
        make_trip(GREEN, LONG_AGO),
        make_trip(GREEN, LATER),
    )
    assert collect_sorted_values(
        feed.run_with_a_stop(jobs.stream_fct_green, facts), "pickup_datetime"
    ) == [NOON, LATER]


def test_reads_new_file_with_old_modification_time(feed):
    feed.drop(GREEN.raw_table, make_trip(GREEN))
    feed.run(jobs.stream_fct_green)
    os.utime(
        feed.drop(GREEN.raw_table, make_trip(GREEN, LATER)), (0, LONG_AGO.timestamp())
    )
    assert collect_sorted_values(
        feed.run(jobs.stream_fct_green), "pickup_datetime"
    ) == [NOON, LATER]


def test_late_safe_stream_keeps_late_trips_and_permanently_retracts_duplicate_keys(
    feed,
):
    job = jobs.stream_fct_yellow_late_safe
    feed.drop(YELLOW.raw_table, make_trip(YELLOW))
    assert collect_sorted_values(
        feed.run_with_a_stop(job, facts), "pickup_datetime"
    ) == [NOON]
    feed.drop(
        YELLOW.raw_table,
        make_trip(YELLOW, tolls_amount=6.0),
        make_trip(YELLOW, LONG_AGO),
    )
    assert collect_sorted_values(
        feed.run_with_a_stop(job, facts), "pickup_datetime"
    ) == [LONG_AGO]
    feed.drop(YELLOW.raw_table, make_trip(YELLOW), make_trip(YELLOW, LATER))
    assert collect_sorted_values(feed.run(job), "pickup_datetime") == [LONG_AGO, LATER]


def test_hourly_totals_count_each_record_exactly_once_including_late_data(feed):
    write_tables(feed.inbox, zone_lookup=[(1, "Queens")], boroughs=[(4, "queens")])
    feed.drop(YELLOW.raw_table, make_trip(YELLOW), make_trip(YELLOW, LATER))
    feed.run(jobs.stream_borough_hourly)
    feed.drop(YELLOW.raw_table, make_trip(YELLOW))
    feed.drop(GREEN.raw_table, make_trip(GREEN, LONG_AGO, pulocationid=99))
    assert collect_sorted_rows(
        feed.run_with_a_stop(jobs.stream_borough_hourly, totals)
    ) == [
        ("green", LONG_AGO.replace(minute=0), None, 1, 10),
        ("yellow", NOON, 4, 2, 20),
        ("yellow", LATER, 4, 1, 10),
    ]


def test_alert_clears_when_remaining_records_in_file_are_valid(feed):
    feed.drop(
        YELLOW.raw_table, make_trip(YELLOW), make_trip(YELLOW, dropoff_datetime=None)
    )
    assert collect_sorted_rows(
        feed.run(jobs.stream_quality_monitor), "records", "invalid", "alert"
    ) == [(2, 1, True)]
    feed.drop(YELLOW.raw_table, *[make_trip(YELLOW)] * 3)
    counts_df = feed.run_with_a_stop(jobs.stream_quality_monitor, totals)
    assert collect_sorted_rows(counts_df, "records", "invalid", "alert") == [
        (5, 1, False)
    ]


def test_state_store_uses_requested_partition_count_without_changing_session_conf(
    spark, feed
):
    feed.drop(YELLOW.raw_table, make_trip(YELLOW))
    with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
        feed.run(partial(jobs.stream_quality_monitor, state_partitions=3))
    assert len(list(Path(feed.out_dir).glob("stream_progress/*/state/0/[0-9]*"))) == 3


@pytest.mark.parametrize(
    "job", [jobs.stream_fct_yellow_late_safe, jobs.stream_stage_records]
)
def test_batch_leaves_no_dataframe_checkpoint_files(spark, feed, job):
    feed.drop(YELLOW.raw_table, make_trip(YELLOW))
    feed.drop("landed_records", (1, "yellow_tripdata_2024-06.parquet", NOON, "{}"))
    checkpoint_root = Path(urlparse(prepare_checkpoint_root(spark)).path)
    paths_before = set(checkpoint_root.rglob("*"))
    feed.run(job)
    assert set(checkpoint_root.rglob("*")) <= paths_before


def test_batch_reads_retracted_ids_only_from_its_month_partitions(feed):
    feed.drop(YELLOW.raw_table, *[make_trip(YELLOW, LONG_AGO)] * 2)
    feed.run(jobs.stream_fct_yellow_late_safe)
    (old_partition_file,) = Path(feed.out_dir).glob("fct_yellow_withdrawn/*/*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    old_partition_file.write_bytes(b"not to be read")
    feed.drop(YELLOW.raw_table, make_trip(YELLOW))
    assert collect_sorted_values(
        feed.run(jobs.stream_fct_yellow_late_safe), "pickup_datetime"
    ) == [NOON]


def test_each_record_is_staged_quarantined_or_ignored_exactly_once(feed):
    # The payloads are synthetic, and one is deliberately truncated.
    payloads = [
        ("yellow", '{"extra": 1}'),
        ("yellow", '{"extra"'),
        ("green", "{}"),
        ("fhv", "{}"),
    ]
    records = [
        (record_id, f"{service}_tripdata_2024-06.parquet", NOON, payload)
        for record_id, (service, payload) in enumerate(payloads)
    ]
    feed.drop("landed_records", *records)
    assert [
        row[1:5]
        for row in collect_sorted_rows(
            feed.run_with_a_stop(jobs.stream_stage_records, staging)
        )
    ] == [
        (1, 0, 0, 1),
        (1, 1, 0, 0),
        (2, 1, 1, 0),
    ]
