"""Fuzzy joins on names with inconsistent spelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.text import normalize_name

# Names of this length or shorter produce too many false positives in substring matching.
SHORT_NAME_LENGTH = 3


def match_names(
    left: DataFrame, right: DataFrame, keywords: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct matching (`left_name`, `right_name`) pairs from two single-column DataFrames.

    Ignoring case and surrounding spaces, two names match if they are equal, if both contain the same
    keyword, or if neither is short and one contains the other. In the contained name, `_` and `%` act as
    SQL LIKE wildcards. Nulls never match.

    Blocking avoids a cross join: a name can only contain another if it contains that name's first few literal
    characters, so an equi-join on these n-grams finds every candidate.
    """
    candidates = _with_join_keys(left, "left", "right", keywords).join(
        _with_join_keys(right, "right", "left", keywords), "join_key"
    )
    left_name = normalize_name("left_name")
    right_name = normalize_name("right_name")
    neither_short = (
        F.least(F.length("left_name"), F.length("right_name")) > SHORT_NAME_LENGTH
    )
    is_match = (
        F.col("join_key").startswith("keyword:")
        | (left_name == right_name)
        | (
            neither_short
            & (_contains(left_name, right_name) | _contains(right_name, left_name))
        )
    )
    return candidates.filter(is_match).select("left_name", "right_name").distinct()


def _with_join_keys(
    names: DataFrame, side: str, other_side: str, keywords: Sequence[str]
) -> DataFrame:
    """Explode each distinct name into join keys: a probe for the other side, its own n-grams and its keywords."""
    column = f"{side}_name"
    probe_key = F.expr(
        f"array('in {other_side}:' || regexp_extract(name, '[^%_]{{1,3}}', 0))"
    )
    ngram_keys = F.expr(
        f"""flatten(transform(sequence(0, length(name)), start ->
                transform(sequence(0, 3), width -> 'in {side}:' || substr(name, start, width))))"""
    )
    keyword_keys = F.array(
        *[
            F.when(F.col("name").contains(word.upper()), f"keyword:{word}")
            for word in keywords
        ]
    )
    join_keys = F.array_distinct(
        F.concat(probe_key, ngram_keys, F.array_compact(keyword_keys))
    )
    distinct_names = (
        names.toDF(column)
        .dropna()
        .distinct()
        .withColumn("name", normalize_name(column))
    )
    return distinct_names.select(column, F.explode(join_keys).alias("join_key"))


def _contains(text: Column, pattern: Column) -> Column:
    escaped = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    return F.like(text, F.concat(F.lit("%"), escaped, F.lit("%")))
