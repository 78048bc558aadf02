"""Declarative data quality tests. All tests on a table share three kinds of scan.

Row tests are evaluated in a single aggregation. Accepted-value and relationship tests share one count of
distinct values. Each uniqueness test groups by its column. Nulls fail only `NotNull`.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.frames import (
    literal_table,
    union_all,
    filter_without_pushdown,
)
from meterhouse.operators.lineage import prepare_lookup


@dataclass(frozen=True)
class NotNull:
    """Checks that the column contains no nulls."""

    kind: ClassVar[str] = "not_null"
    column: str

    @property
    def fails(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class ExpressionIsTrue:
    """Checks that a SQL condition on the column is never false."""

    kind: ClassVar[str] = "expression_is_true"
    column: str
    expression: str

    @property
    def fails(self) -> str:
        return f"({self.expression}) IS FALSE"


@dataclass(frozen=True)
class Between:
    """Checks that the column is within bounds for rows matching `where`. NaN compares greater than any bound."""

    kind: ClassVar[str] = "between"
    column: str
    low: float | None = None
    high: float | None = None
    strict: bool = False
    where: str = "true"

    @property
    def checked(self) -> str:
        return f"({self.where}) AND {self.column} IS NOT NULL"

    @property
    def too_low(self) -> str:
        return self._beyond("<=" if self.strict else "<", self.low)

    @property
    def too_high(self) -> str:
        return self._beyond(">=" if self.strict else ">", self.high)

    @property
    def fails(self) -> str:
        return f"({self.too_low}) OR ({self.too_high})"

    def _beyond(self, comparison: str, bound: float | None) -> str:
        return (
            "false"
            if bound is None
            else f"({self.where}) AND {self.column} {comparison} {bound}"
        )


@dataclass(frozen=True)
class Unique:
    """Checks that the column has no duplicates. Failures are counted per distinct value."""

    kind: ClassVar[str] = "unique"
    column: str


@dataclass(frozen=True)
class AcceptedValues:
    """Checks that the column contains only the listed integers or strings. Failures are counted per distinct value."""

    kind: ClassVar[str] = "accepted_values"
    column: str
    values: tuple[int | str, ...]


@dataclass(frozen=True)
class Relationship:
    """Checks referential integrity: each value of an integer or string column exists in `field` of table `parent`."""

    kind: ClassVar[str] = "relationships"
    column: str
    parent: str
    field: str


RowTest = NotNull | ExpressionIsTrue | Between
ValueTest = AcceptedValues | Relationship
DataTest = RowTest | ValueTest | Unique


def primary_key_tests(column: str) -> list[DataTest]:
    """Return the uniqueness and not-null tests for a primary key column."""
    return [Unique(column), NotNull(column)]


def id_range_tests(
    columns: Sequence[str], lookup: DataFrame, id_col: str
) -> list[Between]:
    """Return tests that bound `columns` by a lookup table's minimum and maximum ID. An empty table sets no bounds."""
    min_id, max_id = lookup.agg(F.min(id_col), F.max(id_col)).first()
    return [Between(column, min_id, max_id) for column in columns]


def run_tests(
    rows: DataFrame,
    tests: Sequence[DataTest],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per test with `column_name`, `test`, `failures` and `passed`. Failing tests don't raise."""
    if len({(test.column, test.kind) for test in tests}) < len(tests):
        raise ValueError("A column can have only one test of each kind.")
    results = [
        _count_duplicate_values(rows, test)
        for test in tests
        if isinstance(test, Unique)
    ]
    if row_tests := [test for test in tests if isinstance(test, RowTest)]:
        results.append(count_failing_rows(rows, row_tests).drop("row_count"))
    if value_tests := [test for test in tests if isinstance(test, ValueTest)]:
        results.append(_count_invalid_values(rows, value_tests, parents or {}))
    return union_all(results).selectExpr(
        "column_name", "test", "failures", "failures = 0 AS passed"
    )


def count_failing_rows(rows: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return one row per row test with `column_name`, `test`, the table's `row_count` and the number of `failures`."""
    results = ", ".join(
        f"struct({_test_labels_sql(test)}, count_if({test.fails}) AS failures)"
        for test in tests
    )
    counts = rows.selectExpr("count(*) AS row_count", f"array({results}) AS results")
    return counts.selectExpr("row_count", "inline(results)")


def get_failing_rows(rows: DataFrame, tests: Mapping[str, RowTest]) -> DataFrame:
    """Return each row once per test it fails, with the test name in `test`.

    The filter can be pushed down to the scan, but this is only suitable for a few tests. For a full suite, use
    `get_failures_by_row`, whose planning time scales better.
    """
    test_names = F.array(
        *[F.when(F.expr(test.fails), name) for name, test in tests.items()]
    )
    failing_rows = rows.filter(
        " OR ".join(f"({test.fails})" for test in tests.values())
    )
    return failing_rows.withColumn("test", F.explode(test_names)).filter(
        "test IS NOT NULL"
    )


def get_failures_by_row(
    rows: DataFrame,
    tests: Sequence[DataTest],
    parents: Mapping[str, DataFrame] | None = None,
    passed: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """Return the rows that fail a test of any kind, with a `failures` array of (`column_name`, `test`) structs.

    `passed` lists the (column, kind) of tests to skip because these same rows already passed them in `run_tests`.
    """
    joined, conditions = rows, []
    for i, test in enumerate(tests):
        if (test.column, test.kind) in passed:
            conditions.append("false")
        elif isinstance(test, RowTest):
            conditions.append(test.fails)
        elif isinstance(test, AcceptedValues):
            conditions.append(
                f"{test.column} NOT IN ({', '.join(map(repr, test.values))})"
            )
        else:
            if isinstance(test, Unique):
                lookup = prepare_lookup(_repeated(rows, test))
                null_check = "IS NOT NULL"
            else:
                lookup = parents[test.parent].select(test.field).distinct()
                null_check = "IS NULL"
            joined = joined.join(
                lookup.toDF(f"_match_{i}"),
                F.expr(f"{test.column} = _match_{i}"),
                "left",
            )
            conditions.append(f"{test.column} IS NOT NULL AND _match_{i} {null_check}")
    failures = ", ".join(
        f"IF({cond}, struct({_test_labels_sql(test)}), NULL)"
        for test, cond in zip(tests, conditions)
    )
    failing_rows = filter_without_pushdown(
        joined, " OR ".join(f"({cond})" for cond in conditions)
    )
    return failing_rows.selectExpr(
        *rows.columns, f"array_compact(array({failures})) AS failures"
    )


def count_values(
    rows: DataFrame, columns: Sequence[str], *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and any extra aggregates per group, `column_name` and non-null `value` (cast to string)."""
    structs = ", ".join(
        f"struct('{name}' AS column_name, CAST({name} AS string) AS value)"
        for name in columns
    )
    unpivoted = rows.selectExpr("*", f"inline(array({structs}))").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("row_count"), *extra_aggs
    )


def find_invalid_values(
    rows: DataFrame,
    tests: Sequence[ValueTest],
    parents: Mapping[str, DataFrame],
    *extra_aggs: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `count_values` rows whose value fails a `test`.

    Values are aggregated before the lookup, so frequent values don't skew the join.
    """
    counts = count_values(
        rows, sorted({test.column for test in tests}), *extra_aggs, by=by
    )
    allowed = union_all(_get_allowed_values(rows, test, parents) for test in tests)
    checks = counts.join(_build_test_metadata(rows, tests), "column_name")
    return checks.join(allowed, ["column_name", "test", "value"], "left_anti")


def _get_allowed_values(
    rows: DataFrame, test: ValueTest, parents: Mapping[str, DataFrame]
) -> DataFrame:
    if isinstance(test, Relationship):
        values = parents[test.parent].selectExpr(
            f"CAST({test.field} AS string) AS value"
        )
    else:
        values = literal_table(
            rows.sparkSession, [(value,) for value in test.values], {"value": "string"}
        )
    return values.selectExpr(
        f"'{test.column}' AS column_name", f"'{test.kind}' AS test", "value"
    )


def _count_invalid_values(
    rows: DataFrame, tests: Sequence[ValueTest], parents: Mapping[str, DataFrame]
) -> DataFrame:
    # Aggregate on the native types first so that only distinct values are cast to string.
    columns = sorted({test.column for test in tests})
    counts = rows.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows")
    )
    failures_sql = f"IF(test = '{Relationship.kind}', _rows, 1) AS failures"
    invalid = find_invalid_values(counts, tests, parents, F.sum("_rows").alias("_rows"))
    invalid = invalid.selectExpr("column_name", "test", failures_sql)
    zero_counts = _build_test_metadata(rows, tests).selectExpr("*", "0L AS failures")
    return (
        invalid.union(zero_counts)
        .groupBy("column_name", "test")
        .agg(F.sum("failures").alias("failures"))
    )


def _repeated(rows: DataFrame, test: Unique) -> DataFrame:
    return (
        rows.filter(f"{test.column} IS NOT NULL")
        .groupBy(test.column)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _count_duplicate_values(rows: DataFrame, test: Unique) -> DataFrame:
    counts = _repeated(rows, test).selectExpr(
        f"struct({_test_labels_sql(test)}, count(*) AS failures) AS result"
    )
    return counts.select("result.*")


def _build_test_metadata(rows: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    labels = [(test.column, test.kind) for test in tests]
    return literal_table(
        rows.sparkSession, labels, {"column_name": "string", "test": "string"}
    )


def _test_labels_sql(test: DataTest) -> str:
    return f"'{test.column}' AS column_name, '{test.kind}' AS test"
