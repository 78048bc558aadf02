"""Expose the star schema as temp views and catalog tables for SQL analysts and dashboard tools."""

from pyspark.sql import SparkSession

from meterhouse.plans.warehouse.codes import CODE_LISTS, create_code_views
from meterhouse.plans.warehouse.facts import get_fact_table
from meterhouse.plans.warehouse.star import StarSchema
from meterhouse.services import SERVICES
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import store


def create_temp_views(spark: SparkSession, star: StarSchema) -> None:
    """Create a temp view for each dimension and fact table, plus a `trips` view that unions both fact tables."""
    create_code_views(spark)
    relations = {
        "dim_borough": star.borough_dimension(),
        "dim_zone_lookup": star.zone_dimension(),
        **{f"fct_{service.name}": star.fact(service) for service in SERVICES},
        "trips": star.trips(),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def register_tables(warehouse: Folder, database: str) -> None:
    """Register a built warehouse's dimensions and facts as external tables in a catalog database.

    No fact data is copied. Rerun to discover the monthly partitions loaded since the last registration.
    """
    spark = warehouse.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )
    for code_list in CODE_LISTS:
        store(code_list.rows(spark), warehouse / code_list.view)
    for name in (
        "dim_borough",
        "dim_zone_lookup",
        *(code_list.view for code_list in CODE_LISTS),
    ):
        _register(f"{database}.{name}", warehouse / name, "USING parquet")
    for service in SERVICES:
        name = f"{database}.fct_{service.name}"
        fact = get_fact_table(warehouse, service)
        _register(
            name,
            fact.folder,
            f"({fact.schema.toDDL()}) USING parquet PARTITIONED BY ({fact.partition_by})",
        )
        spark.catalog.recoverPartitions(name)


def _register(name: str, folder: Folder, table_spec: str) -> None:
    statement = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_spec} LOCATION :path"
    )
    folder.spark.sql(statement, {"name": name, "path": folder.full_path()})
    folder.spark.catalog.refreshTable(name)
