"""String and array column expressions for operators that use only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.llm.words import WORD_PATTERN


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Spark re-evaluates an expression referenced inside a lambda for every element, which takes quadratic time on
    long text. Binding the value to a lambda variable avoids this.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def sha256_concat(parts: Column, separator: str) -> Column:
    """Return the lowercase SHA-256 hex digest of `parts` joined with `separator`."""
    return F.sha2(F.array_join(parts, separator), 256)
