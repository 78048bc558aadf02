"""Code lookup dimensions: vendor, payment type, rate code and trip type."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.text import extract_file_year
from meterhouse.operators.frames import explode_cases, literal_table, union_all
from meterhouse.sources.folders import Folder
from meterhouse.sources.table import Table


@dataclass(frozen=True, eq=False)
class CodeList:
    """A static code dimension and the fact column that references it."""

    name: str
    fact_column: str
    description_column: str
    descriptions: Mapping[int, str]

    @property
    def view(self) -> str:
        return f"dim_{self.name}"

    @property
    def code_column(self) -> str:
        return f"{self.name}_id"

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the dimension with one row per code. Codes are never null."""
        columns = {self.code_column: "int", self.description_column: "string"}
        return literal_table(spark, list(self.descriptions.items()), columns).filter(
            f"{self.code_column} IS NOT NULL"
        )

    def describe(self) -> Column:
        """Look up the description of a fact row's code without a join. Null or unknown codes map to null."""
        description_map = F.create_map(
            *[F.lit(part) for entry in self.descriptions.items() for part in entry]
        )
        return F.try_element_at(description_map, self.fact_column).alias(
            self.description_column
        )


# Codes reported by the taxi meters, with their published descriptions.
VENDORS = CodeList(
    "vendor",
    "vendorid",
    "vendor_name",
    {
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
    },
)
PAYMENT_TYPES = CodeList(
    "payment_type",
    "payment_type_id",
    "payment_type_desc",
    {
        0: "Flex Fare trip",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
RATE_CODES = CodeList(
    "rate_code",
    "ratecodeid",
    "rate_code_desc",
    {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Null/unknown",
    },
)
TRIP_TYPES = CodeList(
    "trip_type", "trip_type_id", "trip_type_desc", {1: "Street-hail", 2: "Dispatch"}
)

CODE_LISTS = (VENDORS, PAYMENT_TYPES, RATE_CODES, TRIP_TYPES)

CARD_PAYMENT = 1
STANDARD_RATE = 1
STREET_HAIL = 1


def create_code_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Create a temp view for each code list and return the views keyed by name."""
    for code_list in CODE_LISTS:
        code_list.rows(spark).createOrReplaceTempView(code_list.view)
    return {code_list.view: spark.table(code_list.view) for code_list in CODE_LISTS}


def count_code_usage(trips: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """Count the trips for each code in the code dimensions, including unused codes."""
    known_codes = union_all(
        views[code_list.view]
        .toDF("code", "description")
        .withColumn("dimension", F.lit(code_list.name))
        for code_list in CODE_LISTS
    )
    code_counts = _unpivot_codes(trips).groupBy("dimension", "code").count()
    usage = known_codes.join(code_counts, ["dimension", "code"], "left")
    return usage.selectExpr(
        "dimension", "code", "description", "coalesce(count, 0) AS trips"
    )


def get_codes_by_year(staged_df: DataFrame) -> DataFrame:
    """Return the distinct (`loaded_year`, `dimension`, `code`) rows by source file year, including null codes."""
    return (
        _unpivot_codes(staged_df)
        .select(
            extract_file_year("source_file").alias("loaded_year"), "dimension", "code"
        )
        .distinct()
    )


def get_code_table(warehouse: Folder) -> Table:
    """Return the table that stores the incrementally loaded code dimensions."""
    return Table(
        warehouse / "dim_codes",
        StructType.fromDDL("dimension string, code int, loaded_year int"),
    )


def append_new_codes(table: Table, codes: DataFrame) -> None:
    """Append the codes above their dimension's stored maximum. The initial load writes all non-null codes."""
    codes = codes.filter("code IS NOT NULL")
    if table.exists():
        max_codes = (
            table.read().groupBy("dimension").agg(F.max("code").alias("greatest_code"))
        )
        table.append(codes.join(max_codes, "dimension").filter("code > greatest_code"))
    else:
        table.overwrite(codes)


def _unpivot_codes(trips: DataFrame) -> DataFrame:
    available_lists = [
        code_list for code_list in CODE_LISTS if code_list.fact_column in trips.columns
    ]
    return explode_cases(
        trips,
        "dimension",
        {
            code_list.name: {"code": F.col(code_list.fact_column)}
            for code_list in available_lists
        },
    )
