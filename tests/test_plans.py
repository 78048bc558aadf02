"""Tests for the physical plan properties needed to run at scale."""

import re

import pytest

from meterhouse.cli import discover_jobs
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.plans.landing.raw_load import raw_table, stage_loaded_records
from meterhouse.plans.quality.rejections import (
    gate_funnel,
    rejected_trips,
    repeated_keys,
)
from meterhouse.plans.warehouse.facts import clean_trips, fact_rows
from meterhouse.plans.warehouse.star import open_star_schema
from meterhouse.services import GREEN, SERVICES
from meterhouse.settings import AS_OF
from meterhouse.sources.inputs import read_raw_tables

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with AQE and automatic broadcast joins disabled."""
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


def max_method_size(plan):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))


@pytest.mark.parametrize(
    ("unused", "expected"),
    [
        (["store_and_fwd_flag"], ["HashAggregate", "Exchange", "HashAggregate"]),
        ([], ["Sort", "SortAggregate", "Exchange", "Sort", "SortAggregate"]),
    ],
    ids=["numbers only", "with the text flag"],
)
def test_both_services_share_one_shuffle_after_partial_aggregation(
    spark, data_dir, plan_of, unused, expected
):
    plan = plan_of(open_star_schema(spark, data_dir, AS_OF).trips().drop(*unused))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    row_level_operators = ("ColumnarToRow", "Filter", "Project", "Generate")
    assert [op for op in operators if op not in row_level_operators] == [
        "Scan",
        "Scan",
        "Union",
        *expected,
    ]
    assert all(
        f"GreaterThanOrEqual({service.time_prefix}_pickup_datetime,2021-01-01" in plan
        for service in SERVICES
    )


@pytest.mark.parametrize("services", [SERVICES, [GREEN]], ids=["both", "green"])
@pytest.mark.parametrize(
    "step", [clean_trips, gate_funnel, rejected_trips, repeated_keys]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, data_dir, plan_of, step, services
):
    df = step(read_raw_tables(spark, data_dir, services), AS_OF)
    assert max_method_size(plan_of(df, "codegen")) < MAX_COMPILED_METHOD_BYTES


def test_staging_pushes_variant_field_extraction_into_scan(spark, folder, plan_of):
    table = raw_table(folder, GREEN)
    raw_df = spark.sql("SELECT 'file', 'path', parse_json('{}'), array('key'), 1").toDF(
        *table.schema.names
    )
    table.write_partition(raw_df, 1)
    fact_df = fact_rows(
        stage_loaded_records(table.read(), GREEN, accept_lower_case=True), GREEN, AS_OF
    )
    (read_schema,) = re.findall("ReadSchema: .*", plan_of(fact_df))
    assert "double" in read_schema and "variant" not in read_schema
    assert max_method_size(plan_of(fact_df, "codegen")) < MAX_COMPILED_METHOD_BYTES


def test_source_tests_prune_unused_columns(spark, data_dir, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(discover_jobs()["test_raw_sources"](spark, data_dir)),
    )
    assert [len(schema.split(",")) for schema in read_schemas] == [2, 2]


def test_borough_matching_avoids_cartesian_and_nested_loop_joins(
    spark, data_dir, plan_of
):
    assert not re.search(
        "Cartesian|NestedLoop",
        plan_of(open_star_schema(spark, data_dir, AS_OF).zone_dimension()),
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, plan_of, max_bytes, is_broadcast
):
    joined_df = spark.range(1000).join(
        prepare_lookup(spark.range(100), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 100
