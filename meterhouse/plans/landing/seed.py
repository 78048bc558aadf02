"""Load the zone list from the numbered lines of a CSV file."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import top_n_per_group
from meterhouse.sources.downloads import read_numbered_lines
from meterhouse.sources.folders import Folder
from meterhouse.sources.inputs import INPUT_COLUMNS, get_input_schema, read_input
from meterhouse.sources.table import store

log = logging.getLogger(__name__)

# Quotes inside a quoted field are escaped by doubling them; backslashes are literal.
_CSV_OPTIONS = {"escape": '"'}

_ID = '(?:[0-9]++|"[0-9]++")'
_TEXT = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def load_seed(folder: Folder, data_dir: str, csv_file: str | None = None) -> DataFrame:
    """Store and return the zones from `csv_file` (default: `zone_csv_lines`), storing malformed lines separately."""
    if csv_file:
        lines_df = read_numbered_lines(folder.spark, f"{data_dir}/{csv_file}")
    else:
        lines_df = read_input(folder.spark, data_dir, "zone_csv_lines")
    parsed_df = parse_zone_lines(lines_df)
    if malformed_count := store(
        get_malformed_lines(parsed_df), folder / "zone_seed_bad_lines"
    ).count():
        log.warning(
            "%d bad lines of the zone list are set aside in %s",
            malformed_count,
            folder.path,
        )
    return store(get_valid_zones(parsed_df), folder / "zone_seed")


def deduplicate_seed_zones(seed_df: DataFrame) -> DataFrame:
    """Deduplicate zones by `location_id`, keeping the first line for each."""
    return top_n_per_group(seed_df, ["location_id"], ["line_no"], 1, "rank").select(
        *INPUT_COLUMNS["zone_lookup"]
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line after the header into a `zone` struct, which is null if the line is malformed.

    Spark's CSV reader tolerates stray quotes and missing fields, so each line is first validated with a regex.
    """
    line_pattern = rf"\A{_ID}(?:,{_TEXT}){{{len(INPUT_COLUMNS['zone_lookup']) - 1}}}\z"
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    text = F.regexp_replace("line_text", r"\r\z", "")
    zone = F.when(
        text.rlike(line_pattern),
        F.from_csv(text, get_input_schema("zone_lookup"), _CSV_OPTIONS),
    )
    parsed_df = lines_df.filter(
        (F.col("line_no") > header_line_no) & (text != "")
    ).withColumn("zone", zone)
    return parsed_df.withColumn(
        "zone", F.expr("IF(zone.location_id IS NULL, NULL, zone)")
    )


def get_valid_zones(parsed_df: DataFrame) -> DataFrame:
    """Return the zone and `line_no` of each valid line, converting empty fields to null."""
    string_exprs = [
        f"nullif(zone.{name}, '') AS {name}"
        for name in ("borough", "zone_name", "service_zone")
    ]
    return parsed_df.filter("zone IS NOT NULL").selectExpr(
        "line_no", "zone.location_id", *string_exprs
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, unchanged."""
    return parsed_df.filter("zone IS NULL").select("line_no", "line_text")
