"""Semi-structured record conversions: typed rows to and from variants, and JSON text to typed columns."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import from_epoch_micros, to_epoch_micros
from meterhouse.functions.text import NUMBER_PATTERN
from meterhouse.operators.frames import with_expressions

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Wide enough for any bigint. Casting to it rounds halves away from zero.
_INTEGER_DECIMAL_TYPE = "decimal(20,0)"

# Wide enough for any int or timestamp, and much faster because it fits in 64 bits.
_COMPACT_INTEGER_DECIMAL_TYPE = "decimal(18,0)"

# For each target type, the source types that can always be cast to it.
_SAFE_SOURCE_TYPES = {
    "string": ("string",),
    "int": ("tinyint", "smallint", "int"),
    "bigint": ("tinyint", "smallint", "int", "bigint"),
    "double": ("tinyint", "smallint", "int", "bigint"),
    "timestamp_ntz": (),
}


class Field(NamedTuple):
    """A field to extract from a record: its column name, data type and case-sensitive source key."""

    column: str
    kind: str
    key: str


def to_variant(column_types: Sequence[tuple[str, str]]) -> str:
    """Build SQL that packs typed columns into a variant object, with timestamps as epoch microseconds."""
    values = [
        f"{_to_numeric(f'`{name}`', dtype)} AS `{name}`" for name, dtype in column_types
    ]
    return f"to_variant_object(struct({', '.join(values)}))"


def from_variant(record: str, field: Field) -> str:
    """Build SQL that extracts a typed field from a variant object, or null if the key is missing or the cast fails.

    Integers are rounded, whereas `variant_get` alone would truncate. Timestamps are read as epoch microseconds.
    """
    return _read_as_type(
        lambda dtype: f"try_variant_get({record}, '$.{field.key}', '{dtype}')",
        field.kind,
    )


def invalid_keys(
    column_types: Sequence[tuple[str, str]], fields: Sequence[Field]
) -> str:
    """Build SQL for the sorted names of columns whose value is invalid for their field, matched case-insensitively.

    Uses the same validation rules as `with_typed_fields`, so `from_variant` reads all other values correctly.
    """
    target_types = {field.key.lower(): field.kind for field in fields}
    checks = [
        f"IF(`{name}` IS NOT NULL AND ({_is_castable(f'`{name}`', source_type, target_types[name.lower()])}) IS NOT TRUE, '{name}', NULL)"
        for name, source_type in sorted(column_types)
        if name.lower() in target_types
        and source_type not in _SAFE_SOURCE_TYPES[target_types[name.lower()]]
    ]
    return (
        f"array_remove(split(concat_ws(' ', {', '.join(checks) or 'NULL'}), ' '), '')"
    )


def with_json_object(
    df: DataFrame, json_expr: str, column: str, schema: str
) -> DataFrame:
    """Parse `json_expr` into a struct or map column of type `schema`; null unless it is a single JSON object."""
    # Spark's parser ignores trailing content after a complete value. Wrapping it in an envelope exposes that content.
    envelope = F.concat(
        F.lit('{"items":['), F.expr(json_expr), F.lit('],"closed":true}')
    )
    parsed = F.from_json(
        envelope,
        f"items array<{schema}>, closed boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    # Input containing `]` could close the envelope early. A single object must fail to parse without its last character.
    truncated = rf"regexp_replace({json_expr}, r'\S\s*+\z', '')"
    is_single_object = (
        rf"{json_expr} RLIKE r'^\s*+\{{' AND json_object_keys({truncated}) IS NULL"
    )
    is_valid = f"""_parsed.closed AND _parsed.broken IS NULL AND size(_parsed.items) = 1
        AND IF(contains({json_expr}, ']'), {is_single_object}, true)"""
    json_object = F.expr(f"IF({is_valid}, _parsed.items[0], NULL)")
    return (
        df.withColumn("_parsed", parsed).withColumn(column, json_object).drop("_parsed")
    )


def with_typed_fields(
    df: DataFrame, json_expr: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse `json_expr` into one typed column per field, plus `is_object` and the sorted `bad_keys` that fail validation.

    A missing key or JSON null yields null. String fields require a string; all others require a number or
    a plain numeric string. Integers are rounded, and timestamps are read as epoch microseconds.

    Most records take a fast path where the parser reads numbers directly. The rest are parsed again to
    validate each value's string representation, which is several times more expensive.
    """
    df = _with_parsed_struct(df, json_expr, "_direct", fields, number_kind="double")
    use_fast_path = " AND ".join(
        [
            "_direct IS NOT NULL",
            *[f"({_is_trivially_valid(field)}) IS NOT FALSE" for field in fields],
        ]
    )
    df = df.selectExpr("*", f"{use_fast_path} AS _is_ordinary")
    df = _with_parsed_struct(
        df,
        f"IF(_is_ordinary, NULL, {json_expr})",
        "_spelled",
        fields,
        number_kind="string",
    )

    sorted_fields = sorted(fields, key=lambda field: field.key)
    bad_keys = ", ".join(
        f"IF({_is_invalid(field, json_expr)}, '{field.key}', NULL)"
        for field in sorted_fields
    )
    validation_exprs = {
        "is_object": "_is_ordinary OR _spelled IS NOT NULL",
        "bad_keys": f"IF(_is_ordinary, array(), array_compact(array({bad_keys})))",
    }
    typed = with_expressions(
        df, {field.column: _typed_value(field) for field in fields}
    )
    return with_expressions(typed, validation_exprs).drop(
        "_direct", "_is_ordinary", "_spelled"
    )


def _with_parsed_struct(
    df: DataFrame,
    json_expr: str,
    column: str,
    fields: Sequence[Field],
    number_kind: str,
) -> DataFrame:
    """Parse JSON into a struct keyed by column name, since JSON keys are case-sensitive but Spark field names are not."""
    dtypes = ["string" if field.kind == "string" else number_kind for field in fields]
    source_schema = ", ".join(
        f"{field.key}: {dtype}" for field, dtype in zip(fields, dtypes)
    )
    target_schema = ", ".join(
        f"{field.column}: {dtype}" for field, dtype in zip(fields, dtypes)
    )
    parsed = with_json_object(df, json_expr, column, f"struct<{source_schema}>")
    return with_expressions(
        parsed, {column: f"CAST({column} AS struct<{target_schema}>)"}
    )


def _is_trivially_valid(field: Field) -> str:
    """Build SQL that proves a fast-path value valid and exact. In JSON, only strings can start with a capital letter."""
    parsed_value = f"_direct.{field.column}"
    if field.kind == "string":
        return f"{parsed_value} >= 'A' AND {parsed_value} <= 'Z'"
    if field.kind == "double":
        return f"abs({parsed_value}) < double('infinity')"
    return f"{parsed_value} = rint({parsed_value}) AND abs({parsed_value}) < {2**31 if field.kind == 'int' else 2**52}D"


def _typed_value(field: Field) -> str:
    """Build SQL that casts a parsed field to its target type, or null if the cast fails."""
    parsed_value = f"_direct.{field.column}"
    raw_value = f"_spelled.{field.column}"
    if field.kind in ("string", "double"):
        return (
            f"IF(_is_ordinary, {parsed_value}, try_cast({raw_value} AS {field.kind}))"
        )
    rounded = f"try_cast(try_cast({raw_value} AS {_INTEGER_DECIMAL_TYPE}) AS bigint)"
    return _cast_to_type(
        f"IF(_is_ordinary, try_cast({parsed_value} AS bigint), {rounded})", field.kind
    )


def _is_castable(value: str, source_type: str, target_type: str) -> str:
    """Build a SQL predicate for whether a value converts to `target_type`, for source types that aren't always safe."""
    if source_type.startswith("timestamp"):
        return (
            f"{from_epoch_micros(_to_numeric(value, source_type))} IS NOT NULL"
            if target_type == "timestamp_ntz"
            else "false"
        )
    if target_type == "string" or not re.fullmatch(
        r"string|\w*int|float|double|decimal.*", source_type
    ):
        return "false"
    typed = _read_as_type(lambda dtype: f"try_cast({value} AS {dtype})", target_type)
    in_range = (
        f"abs({typed}) < double('infinity')"
        if target_type == "double"
        else f"{typed} IS NOT NULL"
    )
    if source_type == "string":
        return rf"{in_range} AND {value} RLIKE r'^{NUMBER_PATTERN}\z'"
    # Small numbers are in range for every target type, so they can skip the rounding cast.
    return f"abs(double({value})) < 1e9 OR {in_range}"


def _to_numeric(value: str, source_type: str) -> str:
    return {
        "timestamp_ntz": to_epoch_micros,
        "timestamp": "unix_micros({})".format,
    }.get(source_type, str)(value)


def _read_as_type(read_as: Callable[[str], str], target_type: str) -> str:
    """Build SQL that converts a value to `target_type`. `read_as` returns the SQL to read it as a given type."""
    if target_type in ("string", "double"):
        return read_as(target_type)
    return _cast_to_type(
        f"try_cast({read_as(_INTEGER_DECIMAL_TYPE if target_type == 'bigint' else _COMPACT_INTEGER_DECIMAL_TYPE)} AS bigint)",
        target_type,
    )


def _cast_to_type(value: str, target_type: str) -> str:
    return (
        from_epoch_micros(value)
        if target_type == "timestamp_ntz"
        else f"try_cast({value} AS {target_type})"
    )


def _is_invalid(field: Field, json_expr: str) -> str:
    """Build SQL that flags an invalid value, reparsing the JSON only for rare ambiguous cases such as 1e3 vs "1e3"."""
    raw_value = f"_spelled.{field.column}"
    was_quoted = f"schema_of_variant(variant_get(try_parse_json({json_expr}), '$.{field.key}')) = 'STRING'"
    if field.kind == "string":
        return f"{raw_value} NOT RLIKE '^[A-Z]' AND NOT {was_quoted}"
    in_range = (
        f"abs({field.column}) < double('infinity')"
        if field.kind == "double"
        else f"{field.column} IS NOT NULL"
    )
    is_plain_number = rf"{raw_value} RLIKE r'^{NUMBER_PATTERN}\z'"
    return f"{raw_value} IS NOT NULL AND (({in_range}) IS NOT TRUE OR (NOT {is_plain_number} AND {was_quoted}))"
