"""Audit the raw records rejected during cleansing and the reasons for their rejection."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.frames import (
    literal_table,
    union_all,
    filter_without_pushdown,
    with_expressions,
)
from meterhouse.operators.key_set import KeySet
from meterhouse.operators.lineage import prepare_lookup, stash
from meterhouse.plans.warehouse.cleansing import (
    RecordsByService,
    flag_invalid_trips,
    build_measure_rules,
    build_record_rules,
    stage_raw,
    filter_valid_trips,
)
from meterhouse.plans.warehouse.facts import GROUPING_KEY, TRIP_KEY
from meterhouse.plans.warehouse.incremental import INITIAL_WATERMARK
from meterhouse.services import Service

# The final quality gate: rejects all otherwise valid rows that share a key.
UNIQUE_KEY = "unique_key"

_KEPT = "kept"


def gate_funnel(raw: RecordsByService, as_of: datetime) -> DataFrame:
    """Count input, rejected and output rows per quality gate. Each rejection is attributed to the first failed gate.

    Uses a single scan: valid rows are grouped by trip key, and invalid rows only by the gate they failed.
    """
    key_if_valid = [
        F.expr(f"IF(gate IS NULL, {name}, NULL) AS {name}") for name in TRIP_KEY
    ]
    group_counts = (
        flag_invalid_trips(raw, as_of).groupBy(*key_if_valid, "service", "gate").count()
    )
    outcome = F.expr(
        f"coalesce(gate, IF(count > 1, '{UNIQUE_KEY}', '{_KEPT}')) AS gate"
    )
    gate_counts = group_counts.groupBy("service", outcome).agg(
        F.sum("count").alias("rejected")
    )

    gate_order = []
    for service in raw:
        rule_names = [
            rule.name
            for rule in (
                *build_record_rules(service, as_of),
                *build_measure_rules([service]),
            )
        ]
        gate_order += [
            (service.name, gate_no, name)
            for gate_no, name in enumerate([*rule_names, UNIQUE_KEY, _KEPT], start=1)
        ]
    gates = literal_table(
        gate_counts.sparkSession,
        gate_order,
        {"service": "string", "gate_no": "int", "gate": "string"},
    )
    rows_in = F.sum("rejected").over(
        Window.partitionBy("service").orderBy(F.desc("gate_no"))
    )
    return (
        gates.join(gate_counts, ["service", "gate"], "left")
        .fillna({"rejected": 0})
        .withColumn("rows_in", rows_in)
        .filter(F.col("gate") != _KEPT)
        .selectExpr(
            *gates.columns, "rows_in", "rejected", "rows_in - rejected AS rows_out"
        )
    )


def rejected_trips(raw: RecordsByService, as_of: datetime) -> DataFrame:
    """Return the raw rows excluded from the fact tables, with their original values and the `gate` they failed.

    Invalid rows need no shuffle. Valid rows are matched against the duplicate keys, which avoids grouping full rows.
    Even if the key set is too large to broadcast, only candidate duplicates are shuffled.
    """
    duplicate_keys = KeySet.of(
        filter_valid_trips(raw, as_of)
        .groupBy(*GROUPING_KEY)
        .count()
        .filter("count > 1"),
        GROUPING_KEY,
    )
    return union_all(
        _get_rejected_rows(stage_raw(df, service), service, duplicate_keys, as_of)
        for service, df in raw.items()
    )


def repeated_keys(raw: RecordsByService, as_of: datetime) -> DataFrame:
    """Return duplicate keys among valid rows, with their source files and whether their total amounts differ."""
    per_file = (
        filter_valid_trips(raw, as_of)
        .groupBy(*GROUPING_KEY, "source_file")
        .agg(
            F.count("*").alias("copies"),
            F.min("total_amount").alias("least"),
            F.max("total_amount").alias("most"),
        )
    )
    agg_exprs = {
        "copies": F.sum("copies"),
        "files": F.count("*"),
        "first_file": F.min("source_file"),
        "last_file": F.max("source_file"),
        "totals_differ": F.min("least") < F.max("most"),
    }
    per_key = per_file.groupBy(*GROUPING_KEY).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return per_key.filter("copies > 1").select("service", *TRIP_KEY, *agg_exprs)


def count_late_rows_per_file(raw: RecordsByService, as_of: datetime) -> DataFrame:
    """Return each file's starting watermark and count of valid rows skipped as late, assuming files load in order."""
    file_key = ["service", "source_file"]
    pickups = stash(filter_valid_trips(raw, as_of).select(*file_key, "pickup_datetime"))
    latest_pickups = pickups.groupBy(*file_key).agg(
        F.max("pickup_datetime").alias("max_pickup")
    )
    prior_files_window = (
        Window.partitionBy("service")
        .orderBy("source_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark = F.coalesce(
        F.max("max_pickup").over(prior_files_window),
        F.expr(timestamp_ntz_literal(INITIAL_WATERMARK)),
    )

    is_late = F.col("pickup_datetime") <= F.col("mark")
    return (
        pickups.join(
            prepare_lookup(latest_pickups.select(*file_key, watermark.alias("mark"))),
            file_key,
        )
        .groupBy(*file_key)
        .agg(
            F.count("*").alias("valid_rows"),
            F.max("pickup_datetime").alias("max_pickup"),
            F.max("mark").alias("mark"),
            F.count_if(is_late).alias("late_rows"),
            F.min(F.when(is_late, F.col("pickup_datetime"))).alias(
                "oldest_late_pickup"
            ),
        )
    )


def _get_rejected_rows(
    staged: DataFrame, service: Service, duplicate_keys: KeySet, as_of: datetime
) -> DataFrame:
    # Copy each column to preserve its original value before defaults and rounding are applied.
    backup_columns = {f"sent_{name}": name for name in staged.columns}
    records = {service: with_expressions(staged, backup_columns)}
    invalid_rows = filter_without_pushdown(
        flag_invalid_trips(records, as_of), "gate IS NOT NULL"
    )
    duplicate_rows = duplicate_keys.keep(filter_valid_trips(records, as_of)).withColumn(
        "gate", F.lit(UNIQUE_KEY)
    )
    restore_exprs = [
        f"{backup_name} AS {name}" for backup_name, name in backup_columns.items()
    ]
    return invalid_rows.unionByName(duplicate_rows).selectExpr(
        "service", *restore_exprs, "gate"
    )
