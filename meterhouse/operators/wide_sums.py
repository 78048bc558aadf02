"""Exact sums of arbitrarily large monetary amounts.

A double can have 309 digits but a decimal only 38, so cents are summed in 18-digit limbs and carries are propagated last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import round_half_up

_LIMB_DIGITS = 18
_LIMB = 10**_LIMB_DIGITS
_NUM_LIMBS = 19
_WIDE_DECIMAL_TYPE = "decimal(38,0)"

# Below this amount, a double represents any whole number of cents exactly.
_FAST_PATH_MAX_DOLLARS = 1e12


def sum_cents(
    rows: DataFrame, group_col: str, dollars: str, **counts: str
) -> DataFrame:
    """Sum finite amounts per group, rounding each one's decimal representation to cents, along with any extra `counts`.

    `cents` is null if the sum overflows a bigint; `size_order` is always a valid sort key for it. Nulls count as 0.
    """
    use_fast_path = f"abs({dollars}) < {_FAST_PATH_MAX_DOLLARS}D"
    mantissa, exponent = (
        f"substring_index(CAST({dollars} AS string), 'E', {side})" for side in (1, -1)
    )
    cent_exponent = f"(try_cast({exponent} AS int) + 2)"
    scaled_cents = f"""IF({use_fast_path},
        CAST(rint({round_half_up(dollars, 2)} * 100) AS bigint),
        CAST(concat({mantissa}, 'E', {cent_exponent} - {_LIMB_DIGITS} * place) AS {_WIDE_DECIMAL_TYPE})
    )"""
    limb_index = f"IF({use_fast_path}, 0, greatest({cent_exponent} - {_LIMB_DIGITS}, 0) DIV {_LIMB_DIGITS})"
    limb_sums = (
        rows.selectExpr("*", f"{limb_index} AS place")
        .selectExpr("*", f"{scaled_cents} AS two_limbs")
        .groupBy(group_col, "place")
        .agg(
            F.expr(f"sum(CAST(two_limbs % {_LIMB} AS {_WIDE_DECIMAL_TYPE})) AS low"),
            F.expr(f"sum(CAST(two_limbs DIV {_LIMB} AS {_WIDE_DECIMAL_TYPE})) AS high"),
            *[F.expr(count).alias(name) for name, count in counts.items()],
        )
    )
    limb_map = F.expr(
        "map_from_entries(collect_list(struct(place, struct(low, high)))) AS places"
    )
    totals = limb_sums.groupBy(group_col).agg(
        limb_map, *[F.sum(name).alias(name) for name in counts]
    )
    # For a sum that fits, the accumulator stays at 0 or -1 until the two lowest limbs. Any other sum overflows to null.
    total_cents = f"""aggregate(size_order, CAST(0 AS {_WIDE_DECIMAL_TYPE}), (so_far, limb) ->
        try_add(try_multiply(so_far, {_LIMB}), limb))"""
    normalized = totals.selectExpr(
        group_col, *counts, f"{_propagate_carries('places')} AS size_order"
    )
    return normalized.selectExpr("*", f"try_cast({total_cents} AS bigint) AS cents")


def _propagate_carries(limb_map: str) -> str:
    """Build SQL for an array of the sign (0 or -1) followed by non-negative limbs, most significant first."""
    sums = f"transform(sequence(0L, {_NUM_LIMBS}), i -> coalesce({limb_map}[i].low, 0) + coalesce({limb_map}[i - 1].high, 0))"
    total = "(limbs[0] + more)"
    remainder = f"pmod(limbs[0] + more, {_LIMB})"
    carry_and_limb = f"CAST(array(({total} - {remainder}) DIV {_LIMB}, {remainder}) AS array<{_WIDE_DECIMAL_TYPE}>)"
    return f"aggregate({sums}, array(CAST(0 AS {_WIDE_DECIMAL_TYPE})), (limbs, more) -> concat({carry_and_limb}, slice(limbs, 2, {_NUM_LIMBS})))"
