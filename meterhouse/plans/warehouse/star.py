"""Star schema access for reports, either read from a built warehouse or derived from raw tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.frames import union_all
from meterhouse.operators.lineage import prepare_lookup
from meterhouse.plans.warehouse import places
from meterhouse.plans.warehouse.codes import CODE_LISTS
from meterhouse.plans.warehouse.facts import (
    TRIP_KEY,
    to_fact_schema,
    to_trip_schema,
    clean_trips,
    get_fact_table,
)
from meterhouse.services import SERVICES, YELLOW, Service
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import get_input_path, read_input, read_raw_tables

BUILD_METADATA_KEY = "build"


class StarSchema(ABC):
    """Interface for reading the fact and dimension tables."""

    @abstractmethod
    def fact(self, service: Service) -> DataFrame:
        """Return a service's fact table, with its published columns and `pickup_month`."""

    @abstractmethod
    def trips(self, services: Sequence[Service] = SERVICES) -> DataFrame:
        """Union the services' clean trips, with `service`, `trip_id`, `pickup_month` and amounts as doubles."""

    @abstractmethod
    def zones(self) -> DataFrame:
        """Return the zone lookup: one row per `location_id`, with its free-text borough."""

    @abstractmethod
    def boroughs(self) -> DataFrame:
        """Return the borough lookup: one row per `borough_id`."""

    @abstractmethod
    def zone_dimension(self) -> DataFrame:
        """Return the zone dimension: one row per zone and matching borough."""

    @abstractmethod
    def borough_dimension(self) -> DataFrame:
        """Return the borough dimension with map coordinates."""

    def zone_boroughs(self) -> DataFrame:
        """Return one row per zone, with the borough that its trips are attributed to."""
        return places.deduplicate_zone_boroughs(self.zone_dimension())


@dataclass(frozen=True)
class StoredStarSchema(StarSchema):
    """A star schema backed by the tables in a warehouse folder."""

    folder: Folder

    def fact(self, service: Service) -> DataFrame:
        return get_fact_table(self.folder, service).read()

    def trips(self, services: Sequence[Service] = SERVICES) -> DataFrame:
        return union_all(
            to_trip_schema(self.fact(service), service) for service in services
        )

    def zones(self) -> DataFrame:
        return self.read("zone_lookup")

    def boroughs(self) -> DataFrame:
        return self.borough_dimension().select("borough_id", "borough", "lat", "lon")

    def zone_dimension(self) -> DataFrame:
        return self.read("dim_zone_lookup")

    def borough_dimension(self) -> DataFrame:
        return self.read("dim_borough")

    def read(self, name: str) -> DataFrame:
        """Read an unpartitioned warehouse table by name."""
        if not (self.folder / name).exists():
            raise FileNotFoundError(
                f"{self.folder.path} has no {name}; warehouse_build or warehouse_update stores it."
            )
        return self.folder.spark.read.parquet((self.folder / name).path)


@dataclass(frozen=True)
class DerivedStarSchema(StarSchema):
    """A star schema derived lazily from the raw tables in `data_dir`. Reports compute only the columns they use.

    The zone and borough lookups can instead be read from catalog tables, which may be in different catalogs.
    """

    spark: SparkSession
    data_dir: str
    as_of: datetime
    zones_table: str | None = None
    boroughs_table: str | None = None

    def fact(self, service: Service) -> DataFrame:
        return to_fact_schema(self.trips([service]), service)

    def trips(self, services: Sequence[Service] = SERVICES) -> DataFrame:
        return clean_trips(
            read_raw_tables(self.spark, self.data_dir, services), self.as_of
        ).drop("source_file")

    def zones(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "zone_lookup", self.zones_table)

    def boroughs(self) -> DataFrame:
        return read_input(self.spark, self.data_dir, "boroughs", self.boroughs_table)

    def zone_dimension(self) -> DataFrame:
        return places.zone_dimension(self.zones(), self.boroughs())

    def borough_dimension(self) -> DataFrame:
        return places.borough_dimension(
            self.boroughs(), read_input(self.spark, self.data_dir, "geo_triples")
        )


def open_star_schema(spark: SparkSession, data_dir: str, as_of: datetime) -> StarSchema:
    """Return the stored star schema if `data_dir` is a warehouse, otherwise derive one from its raw tables.

    A folder with fact tables but no raw trips also counts as a warehouse, regardless of which job wrote them.
    """
    folder = Folder(spark, data_dir)
    build_state = folder.read_note(BUILD_METADATA_KEY)
    names = set(folder.names())
    if build_state and not build_state["finished"]:
        raise RuntimeError(
            f"The build of the warehouse in {data_dir} hasn't finished; run it again."
        )
    has_facts = any(
        get_fact_table(folder, service).folder.name in names for service in SERVICES
    )
    has_raw_trips = any(
        Folder(spark, get_input_path(data_dir, service.raw_table)).name in names
        for service in SERVICES
    )
    return (
        StoredStarSchema(folder)
        if build_state or (has_facts and not has_raw_trips)
        else DerivedStarSchema(spark, data_dir, as_of)
    )


def build_combined_fact(trips: DataFrame) -> DataFrame:
    """Project the trips of all services onto the yellow fact columns, plus the service and trip type."""
    shared_columns = [name for name in YELLOW.fact_columns if name != YELLOW.id_column]
    return trips.selectExpr("service", "trip_id", *shared_columns, "trip_type_id")


def build_trip_detail(
    trips: DataFrame, zone_boroughs: DataFrame, boroughs: DataFrame
) -> DataFrame:
    """Return one row per trip, enriched with code descriptions and its pickup and dropoff zones and boroughs."""
    zones = prepare_lookup(
        zone_boroughs.join(
            boroughs.select("borough_id", "borough"), "borough_id", "left"
        )
    )
    attributes = {
        "zone": "zone_name",
        "service_zone": "service_zone",
        "borough": "borough",
    }
    zone_columns = []
    for prefix, join_key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        columns = {
            f"{prefix}_{suffix}": column for suffix, column in attributes.items()
        }
        trips = places.with_zone(trips, join_key, zones, **columns)
        zone_columns.extend(columns)
    return trips.select(
        "service",
        *TRIP_KEY,
        "total_amount",
        *[code_list.describe() for code_list in CODE_LISTS],
        *zone_columns,
    )
