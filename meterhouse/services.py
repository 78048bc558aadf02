"""Schemas and settings for the raw records and fact tables of the yellow and green taxi services."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# Charge columns that make up a trip's total, in summation order.
COMMON_CHARGES = (
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

# Defaults for nulls: unknown rate code, unknown payment type, not a store-and-forward trip.
COMMON_DEFAULTS = {"ratecodeid": 99, "payment_type_id": 5, "store_and_fwd_flag": "N"}


@dataclass(frozen=True, eq=False)
class Service:
    """Configuration for a taxi service.

    Attributes:
        name: Label used in file names, table names and reports.
        time_prefix: Prefix of the raw `_pickup_datetime` and `_dropoff_datetime` columns.
        charges: Columns that must sum to `total_amount`.
        defaults: Values that replace nulls in the fact table.
        fixed_point: Whether the fact table rounds amounts and distance to two decimal places.
        has_trip_type: Whether records include a trip type (street hail or dispatch).
        fact_schema: Published schema of the fact table, as DDL.
    """

    name: str
    time_prefix: str
    charges: tuple[str, ...]
    defaults: Mapping[str, int | str]
    fixed_point: bool
    has_trip_type: bool
    fact_schema: str

    def __str__(self) -> str:
        return self.name

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def raw_table(self) -> str:
        return f"{self.name}_trips"

    @property
    def data_type(self) -> str:
        """File name prefix of the service's monthly files."""
        return f"{self.name}_tripdata"

    @property
    def fact_columns(self) -> dict[str, str]:
        """Mapping of the fact table's published columns to their data types."""
        tokens = self.fact_schema.split()
        return {
            name: dtype.removesuffix(",")
            for name, dtype in zip(tokens[::2], tokens[1::2])
        }

    @property
    def file_pattern(self) -> str:
        """Regular expression that fully matches the service's file names."""
        return f".*{self.name}.*parquet"

    @property
    def staged_names(self) -> dict[str, str]:
        """Mapping of raw to staged names for the columns renamed in staging."""
        return {
            f"{self.time_prefix}_pickup_datetime": "pickup_datetime",
            f"{self.time_prefix}_dropoff_datetime": "dropoff_datetime",
            "payment_type": "payment_type_id",
            "trip_type": "trip_type_id",
        }

    @property
    def raw_fields(self) -> dict[str, str]:
        """Mapping of raw trip record fields to their data types."""
        return {
            "vendorid": "int",
            "ratecodeid": "int",
            "pulocationid": "bigint",
            "dolocationid": "bigint",
            "passenger_count": "int",
            "trip_distance": "double",
            "fare_amount": "double",
            "extra": "double",
            "mta_tax": "double",
            "tip_amount": "double",
            "tolls_amount": "double",
            "improvement_surcharge": "double",
            "total_amount": "double",
            "congestion_surcharge": "double",
            "cbd_congestion_fee": "double",
            "trip_type" if self.has_trip_type else "airport_fee": "double",
            "payment_type": "int",
            "store_and_fwd_flag": "string",
            f"{self.time_prefix}_pickup_datetime": "timestamp_ntz",
            f"{self.time_prefix}_dropoff_datetime": "timestamp_ntz",
        }


YELLOW = Service(
    name="yellow",
    time_prefix="tpep",
    charges=(*COMMON_CHARGES, "airport_fee"),
    defaults=COMMON_DEFAULTS,
    fixed_point=False,
    has_trip_type=False,
    fact_schema="""
        yellow_id string, dateid date, vendorid int, ratecodeid int, payment_type_id int,
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        fare_amount double, tip_amount double, extra double, tolls_amount double, mta_tax double,
        total_amount double, passenger_count int, pulocationid bigint, dolocationid bigint,
        trip_distance double, store_and_fwd_flag string, improvement_surcharge double,
        congestion_surcharge double, cbd_congestion_fee double, airport_fee double,
        trip_minutes double, trip_hours double, mph double, fare_per_mile double
    """,
)

GREEN = Service(
    name="green",
    time_prefix="lpep",
    charges=COMMON_CHARGES,
    defaults={**COMMON_DEFAULTS, "tip_amount": 0, "tolls_amount": 0},
    fixed_point=True,
    has_trip_type=True,
    fact_schema="""
        green_id string, dateid date, vendorid int, ratecodeid int, payment_type_id int,
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        fare_amount decimal(10,2), tip_amount decimal(10,2), tolls_amount decimal(10,2),
        improvement_surcharge decimal(10,2), extra decimal(10,2), mta_tax decimal(10,2),
        total_amount decimal(10,2), passenger_count int, trip_type_id int,
        pulocationid bigint, dolocationid bigint, trip_distance decimal(10,2), store_and_fwd_flag string,
        congestion_surcharge decimal(10,2), cbd_congestion_fee decimal(10,2),
        trip_minutes double, trip_hours double, mph double, fare_per_mile double
    """,
)

SERVICES = (YELLOW, GREEN)


def get_charge_columns(services: Iterable[Service]) -> list[str]:
    """Return the distinct charge columns across the given services, in summation order."""
    return list(
        dict.fromkeys(charge for service in services for charge in service.charges)
    )
