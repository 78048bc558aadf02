"""Filter a large table against a key set of any size without shuffling the whole table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators import lineage
from meterhouse.operators.frames import (
    union_all,
    null_safe_semi_join,
    null_safe_anti_join,
)

# Maximum number of 64-bit words in the Bloom filter. Each key sets four bits in a single word.
_NUM_WORDS = 2**20
_WORD = f"pmod(shiftright(_hash, 24), {_NUM_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)


@dataclass(frozen=True)
class KeySet:
    """A materialized set of keys with exact, null-safe membership tests.

    Small sets are broadcast. For large sets, a bounded-size Bloom filter is broadcast instead, and only rows that
    pass it are shuffled for an exact comparison. The false positive rate rises beyond roughly ten million keys.
    """

    keys: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "KeySet":
        """Build a key set from the `key` columns of `rows`."""
        keys = rows.select(*key)
        keys, size = lineage.checkpoint_and_measure(keys, lineage.size_in_bytes(keys))
        return cls(keys, size <= lineage.MAX_BROADCAST_BYTES)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self.is_small:
            return null_safe_semi_join(rows, F.broadcast(self.keys), self.keys.columns)
        return null_safe_semi_join(
            self._sift(rows, "left_semi"), self.keys, self.keys.columns
        )

    def remove(
        self, rows: DataFrame, regroup: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the set. `regroup` is applied only to those that were shuffled."""
        if self.is_small:
            return null_safe_anti_join(rows, F.broadcast(self.keys), self.keys.columns)
        false_positives = null_safe_anti_join(
            self._sift(rows, "left_semi"), self.keys, self.keys.columns
        )
        return union_all(
            [
                self._sift(rows, "left_anti"),
                regroup(false_positives) if regroup else false_positives,
            ]
        )

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        bits = F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits")
        bloom_filter = (
            self._hashed(self.keys).groupBy(F.expr(f"{_WORD} AS _word")).agg(bits)
        )
        might_contain = F.expr(f"{_WORD} = _word AND (({_BIT_MASK_SQL}) & ~_bits) = 0")
        return (
            self._hashed(rows)
            .join(F.broadcast(bloom_filter), might_contain, how)
            .drop("_hash")
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Add a `_hash` of the key columns.

        Keys are cast because the hash is type-dependent. The explode stops a join from recomputing it per reference.
        """
        keys_sql = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in self.keys.dtypes
        )
        return rows.selectExpr("*", f"explode(array(xxhash64({keys_sql}))) AS _hash")
