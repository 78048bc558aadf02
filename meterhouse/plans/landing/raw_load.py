"""Bulk-load staged Parquet files into a raw variant table, each file exactly once.

Each row is stored as a single variant, so files may differ in their columns, column names and types.
Keys whose values are invalid for staging are stored with it, as they are cheap to find while the types are still known.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.numbers import sum_or_zero
from meterhouse.operators.frames import with_pushdown_barrier, union_all
from meterhouse.operators.records import Field, to_variant, from_variant, invalid_keys
from meterhouse.plans.landing.staging import SOURCE_KEYS, get_staging_fields
from meterhouse.services import Service
from meterhouse.session import run_concurrently
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import Table

_LOADED_FILES_METADATA_KEY = "loaded_files"
_PARQUET_MAGIC = b"PAR1"

# Parquet readers reject longer footers, so a greater length indicates corruption.
_MAX_FOOTER_BYTES = 100 * 2**20


class LoadResult(NamedTuple):
    """Result of a load run: the `loaded` paths, and the size and failure reason of each `unreadable` file, by path."""

    loaded: list[str]
    unreadable: dict[str, tuple[int, str]]


def raw_table(folder: Folder, service: Service) -> Table:
    """Return a service's raw table, partitioned by `load_run`."""
    schema_ddl = "source_file string, source_path string, record variant, bad_keys array<string>, load_run int"
    return Table(
        folder / f"raw_{service.name}", StructType.fromDDL(schema_ddl), "load_run"
    )


def to_source_column_names(raw_df: DataFrame) -> DataFrame:
    """Rename the columns of typed raw rows to match the publisher's files."""
    return raw_df.withColumnsRenamed(SOURCE_KEYS)


def load_new_files(staging_folder: Folder, service: Service, table: Table) -> list[str]:
    """Load new files under `staging_folder` that match the service's file pattern, and return their paths.

    A file that isn't valid Parquet is recorded as unreadable with a reason, and retried only if its size changes.

    A run is committed by writing its file metadata after its rows. An interrupted run has no metadata,
    so the next run reuses its id and overwrites any partial output.
    """
    runs = get_completed_runs(table)
    loaded, unreadable = merge_load_results(runs)
    seen_files = {*loaded, *((path, size) for path, (size, _) in unreadable.items())}
    sizes = {
        path: size
        for path, size in _find_matching_files(staging_folder, service.file_pattern)
        if not {path, (path, size)} & seen_files
    }
    schema_results = dict(
        zip(
            sizes,
            run_concurrently(
                staging_folder.spark,
                [
                    partial(_read_schema_fingerprint, staging_folder / path)
                    for path in sizes
                ],
            ),
        )
    )
    fingerprints = {
        path: fingerprint
        for path, (fingerprint, _) in schema_results.items()
        if fingerprint
    }
    failures = {
        path: (sizes[path], reason)
        for path, (_, reason) in schema_results.items()
        if reason
    }

    run_id = max(runs, default=0) + 1
    if fingerprints:
        table.write_partition(
            _read_as_variants(
                staging_folder, fingerprints, get_staging_fields(service)
            ),
            run_id,
        )
    table.partition_folder(run_id).write_note(
        _LOADED_FILES_METADATA_KEY, LoadResult(list(fingerprints), failures)._asdict()
    )
    return list(fingerprints)


def get_completed_runs(table: Table) -> dict[int, LoadResult]:
    """Return the result of each completed run, keyed and ordered by run id."""
    metadata_by_run = {
        run_id: table.partition_folder(run_id).read_note(_LOADED_FILES_METADATA_KEY)
        for run_id in sorted(map(int, table.partitions()))
    }
    return {
        run_id: LoadResult(**metadata)
        for run_id, metadata in metadata_by_run.items()
        if metadata is not None
    }


def merge_load_results(runs: Mapping[int, LoadResult]) -> LoadResult:
    """Return the files loaded by any run, and those that no run could read."""
    loaded = {path for result in runs.values() for path in result.loaded}
    failures = {
        path: failure
        for result in runs.values()
        for path, failure in result.unreadable.items()
        if path not in loaded
    }
    return LoadResult(sorted(loaded), failures)


def read_loaded_records(table: Table) -> DataFrame:
    """Read the rows of all completed runs."""
    return table.read(
        [
            run_id
            for run_id, result in get_completed_runs(table).items()
            if result.loaded
        ]
    )


def stage_loaded_records(
    records_df: DataFrame, service: Service, accept_lower_case: bool = False
) -> DataFrame:
    """Extract staging columns from valid records, falling back to lower-case keys if `accept_lower_case` is set."""

    def build_column_expr(field: Field) -> str:
        value_exprs = [
            from_variant("record", field._replace(key=key))
            for key in _get_key_aliases(field, accept_lower_case)
        ]
        return f"coalesce({', '.join(value_exprs)}) AS {field.column}"

    valid_df = records_df.filter(F.size(_bad_keys(service, accept_lower_case)) == 0)
    return with_pushdown_barrier(
        valid_df.selectExpr(*map(build_column_expr, get_staging_fields(service)))
    )


def get_invalid_records(
    records_df: DataFrame, service: Service, accept_lower_case: bool = False
) -> DataFrame:
    """Return the records that `stage_loaded_records` rejects, unchanged, with `bad_keys` limited to the keys it reads."""
    return records_df.withColumn(
        "bad_keys", _bad_keys(service, accept_lower_case)
    ).filter("size(bad_keys) > 0")


def describe_loads(records_df: DataFrame, service: Service) -> DataFrame:
    """Return each loaded file's run id and control totals, for comparison with the publisher's figures."""
    # Extracting the three fields in a projection lets Spark read them without reconstructing the variant.
    fields_df = records_df.select(
        "source_file",
        "load_run",
        F.try_variant_get(
            "record", f"$.{service.time_prefix}_pickup_datetime", "bigint"
        ).alias("pickup"),
        F.try_variant_get("record", "$.passenger_count", "int").alias("passengers"),
        F.try_variant_get("record", "$.cbd_congestion_fee", "double").alias("cbd_fee"),
    )
    return fields_df.groupBy(
        F.lit(service.name).alias("raw_table"), "source_file", "load_run"
    ).agg(
        F.count("*").alias("records"),
        F.min("pickup").alias("min_pickup_micros"),
        F.max("pickup").alias("max_pickup_micros"),
        sum_or_zero("passengers").alias("passengers"),
        F.count("cbd_fee").alias("with_cbd_fee"),
    )


def _get_key_aliases(field: Field, accept_lower_case: bool) -> list[str]:
    return list(
        dict.fromkeys(
            [field.key, field.key.lower()] if accept_lower_case else [field.key]
        )
    )


def _bad_keys(service: Service, accept_lower_case: bool) -> Column:
    keys = [
        key
        for field in get_staging_fields(service)
        for key in _get_key_aliases(field, accept_lower_case)
    ]
    return F.expr(f"array_intersect(bad_keys, array({', '.join(map(repr, keys))}))")


def _find_matching_files(
    folder: Folder, pattern: str, prefix: str = ""
) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and size of each file, or folder of part files, whose name matches `pattern`."""
    for entry in folder.entries():
        if entry.name.startswith(("_", ".")):
            continue
        if re.fullmatch(pattern, entry.name):
            yield prefix + entry.name, entry.size_bytes
        elif entry.is_folder and not entry.name.endswith(".parquet"):
            yield from _find_matching_files(
                folder / entry.name, pattern, f"{prefix}{entry.name}/"
            )


def _read_schema_fingerprint(file: Folder) -> tuple[str | None, str | None]:
    """Read only the footer and return `(fingerprint, None)`, or `(None, reason)` if it is missing or corrupt.

    Files with the same schema share a fingerprint. An error fetching the footer doesn't mean that the file is
    corrupt, so it propagates and fails the load.
    """
    if not file.is_file():
        return file.spark.read.parquet(file.path).schema.toDDL(), None
    trailer = file.last_bytes(8)
    if not trailer.endswith(_PARQUET_MAGIC):
        return None, "no_parquet_footer"
    footer = file.last_bytes(
        len(trailer) + min(int.from_bytes(trailer[:4], "little"), _MAX_FOOTER_BYTES)
    )
    try:
        schema = pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer)).schema
    except (OSError, pa.ArrowException):
        return None, "broken_parquet_footer"
    return (
        str(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in schema
            ]
        ),
        None,
    )


def _read_as_variants(
    staging_folder: Folder, fingerprints: Mapping[str, str], fields: Sequence[Field]
) -> DataFrame:
    """Read the files as variant records, with one scan per distinct schema and no shuffle."""
    files_by_schema = defaultdict(list)
    for path, fingerprint in fingerprints.items():
        files_by_schema[fingerprint].append(staging_folder / path)

    # These expressions run for every row, so decode the path only when needed and avoid a full split.
    file_uri = F.col("_metadata.file_path")
    decoded_path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    source_path = F.when(file_uri.contains("%"), decoded_path).otherwise(file_uri)
    file_name = F.substring_index(source_path, "/", -1)
    folder_name = F.substring_index(F.substring_index(source_path, "/", -2), "/", 1)

    def read_file_group(files: Sequence[Folder]) -> DataFrame:
        source_df = staging_folder.spark.read.parquet(*[file.path for file in files])
        return source_df.select(
            F.when(
                folder_name.isin(*{file.name for file in files}), folder_name
            ).otherwise(file_name),
            source_path,
            F.expr(to_variant(source_df.dtypes)),
            F.expr(invalid_keys(source_df.dtypes, fields)),
        ).toDF("source_file", "source_path", "record", "bad_keys")

    return union_all(
        run_concurrently(
            staging_folder.spark,
            [partial(read_file_group, files) for files in files_by_schema.values()],
        )
    )
