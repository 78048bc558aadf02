"""Builders for small test inputs."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.services import Service
from meterhouse.sources.inputs import INPUT_COLUMNS, get_input_path, get_input_schema

NOON = datetime(2024, 6, 3, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    service: Service, at: datetime = NOON, minutes: float = 10, **overrides: object
) -> dict:
    """Build a raw trip record. By default it passes validation and its total is the sum of its charges."""
    record = {
        **dict.fromkeys(service.charges, 0.0),
        "source_file": f"{service.data_type}_{at:%Y-%m}.parquet",
        "vendorid": 1,
        "ratecodeid": 1,
        "payment_type": 1,
        "trip_type": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "pickup_datetime": at,
        "dropoff_datetime": at + timedelta(minutes=minutes),
        **overrides,
    }
    record.setdefault(
        "total_amount", sum(record[charge] or 0.0 for charge in service.charges)
    )
    for time_column in ("pickup_datetime", "dropoff_datetime"):
        record[f"{service.time_prefix}_{time_column}"] = record.pop(time_column)
    return {name: record[name] for name in INPUT_COLUMNS[service.raw_table]}


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Rows are mappings, or sequences in column order."""
    columns = INPUT_COLUMNS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows), get_input_schema(name))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(
    folder: Path, base_dir: str | None = None, **rows: Iterable[Mapping | Sequence]
) -> str:
    """Write every input table to `folder`, appending the given rows to those from `base_dir`, if provided."""
    for name in INPUT_COLUMNS:
        table = make_arrow_table(name, rows.get(name, []))
        if base_dir:
            base_table = pq.read_table(
                get_input_path(base_dir, name), columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        write_parquet_file(Path(get_input_path(str(folder), name)), table)
    return str(folder)


def write_parquet_file(path: Path, table: pa.Table) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


@contextmanager
def stopped_at(owner: object, name: str, when=lambda *_: True) -> Iterator[None]:
    """Patch a function to fail if `when` holds for its positional arguments, and expect the block to raise that error."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
