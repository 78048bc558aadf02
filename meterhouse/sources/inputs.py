"""Schemas and readers for the input tables, each stored at `<folder>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.services import GREEN, SERVICES, YELLOW, Service
from meterhouse.sources.folders import Folder

INPUT_COLUMNS = {
    "yellow_trips": {"source_file": "string", **YELLOW.raw_fields},
    "green_trips": {"source_file": "string", **GREEN.raw_fields},
    "yellow_reissues": {"source_file": "string", **YELLOW.raw_fields},
    "landed_records": {
        "record_id": "bigint",
        "source_file": "string",
        "loaded_at": "timestamp_ntz",
        "payload": "string",
    },
    "landed_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "remote_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "published_files": {
        "file_id": "bigint",
        "source_file": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
    "geo_triples": {
        "subj": "string",
        "pred": "string",
        "obj": "string",
        "lang": "string",
    },
    "zone_lookup": {
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "zone_csv_lines": {"line_no": "bigint", "line_text": "string"},
    "boroughs": {
        "borough_id": "bigint",
        "borough": "string",
        "lat": "double",
        "lon": "double",
    },
    "operating_costs": {
        "cost_id": "bigint",
        "service": "string",
        "cost_year": "int",
        "cost_per_mile": "double",
        "cost_per_hour": "double",
        "card_fee_rate": "double",
    },
}


def get_input_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in INPUT_COLUMNS[name].items()
    )


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, catalog_table: str | None = None
) -> DataFrame:
    """Read an input table's declared columns from `catalog_table` (any catalog) if given, otherwise from `data_dir`."""
    if catalog_table:
        cast_exprs = [
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in INPUT_COLUMNS[name].items()
        ]
        return spark.table(catalog_table).selectExpr(*cast_exprs)
    df = spark.read.schema(get_input_schema(name)).parquet(
        get_input_path(data_dir, name)
    )
    return df.selectExpr(*INPUT_COLUMNS[name])


def read_optional_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_input`, but return an empty DataFrame if the table is missing from `data_dir`."""
    if Folder(spark, get_input_path(data_dir, name)).exists():
        return read_input(spark, data_dir, name)
    return spark.read.schema(get_input_schema(name)).parquet()


def read_raw_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read a service's raw trip records."""
    return read_input(spark, data_dir, service.raw_table)


def read_raw_tables(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> dict[Service, DataFrame]:
    """Read the raw trip records of the given services, keyed by service."""
    return {service: read_raw_trips(spark, data_dir, service) for service in services}
