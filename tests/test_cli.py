"""Tests for the command-line interface."""

from datetime import date, datetime, timedelta

import pytest

from meterhouse.cli import ALERT_EXIT_CODE, discover_jobs, build_parser, main
from meterhouse.services import GREEN, YELLOW
from meterhouse.settings import AS_OF
from tests.builders import make_trip, write_tables


@pytest.fixture
def small_data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "raw",
        yellow_trips=[make_trip(YELLOW), make_trip(YELLOW, dropoff_datetime=None)],
    )


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


def test_options_are_parsed_to_job_parameter_types():
    parse_args = build_parser().parse_args
    ingest_args = parse_args(
        "ingest_month_range in --services green --first-month 2022-03 --out-dir out".split()
    )
    assert (ingest_args.services, ingest_args.first_month, ingest_args.out_dir) == (
        [GREEN],
        date(2022, 3, 1),
        "out",
    )
    load_args = parse_args(
        "fct_green_incremental in --as-of 2024-01-02T03:04 --catch-up-years".split()
    )
    assert (load_args.as_of, load_args.catch_up_years) == (
        datetime(2024, 1, 2, 3, 4),
        [],
    )
    assert parse_args("stream_fct_green in --no-replay".split()).replay is False


@pytest.mark.parametrize(
    "line",
    ["no_such_job in", "ingest_month_range in --services blue", "warehouse_query in"],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_as_of_defaults_to_current_time_only_in_cli(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, yellow_trips=[make_trip(YELLOW, AS_OF + timedelta(days=1))]
    )
    assert (
        main(["trips_all_services", data_dir, "--fail-if", "true"]) == ALERT_EXIT_CODE
    )
    assert discover_jobs()["trips_all_services"](spark, data_dir).isEmpty()


def test_result_is_printed_or_saved(small_data_dir, tmp_path, capsys):
    assert main(["report_kpis", small_data_dir]) == 0
    assert "|yellow |1    |10.0" in capsys.readouterr().out

    assert (
        main(
            [
                "report_kpis",
                small_data_dir,
                "--save",
                str(tmp_path / "kpis"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert all(
        part_file.read_text().startswith("service,trips,")
        for part_file in (tmp_path / "kpis").glob("*.csv")
    )


@pytest.mark.parametrize(
    ("condition", "status"), [("NOT passed", ALERT_EXIT_CODE), ("failures > 1", 0)]
)
def test_fail_if_condition_sets_exit_code(small_data_dir, condition, status):
    assert main(["test_raw_sources", small_data_dir, "--fail-if", condition]) == status
