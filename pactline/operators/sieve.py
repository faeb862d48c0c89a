"""Bloom filtering to narrow a large table to the few rows relevant to a join or comparison."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.sources.scratch import materialize

_WORDS = 1 << 20
_BIT_FIELDS = (32, 38, 44, 50)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over a set of keys that splits a DataFrame without shuffling it.

    Matching is null-safe with no false negatives, but false positives are possible, so an exact
    check must follow. Rows with equal keys always get the same result. The filter is capped at about
    a million words, so it can be broadcast; more keys only raise the false positive rate.
    """

    keys: list[str]
    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> Sieve:
        """Build a filter from ``keys``, for DataFrames with the same key column names and types."""
        words = _with_key_hash(keys, keys.columns).groupBy(_word().alias("_word"))
        return cls(keys.columns, words.agg(F.bit_or(_bits()).alias("_bits")))

    def stored(self) -> Sieve:
        """Return a materialized copy of the filter for reuse."""
        return Sieve(self.keys, materialize(self.words))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, including false positives."""
        return self._joined(rows, "left_semi")

    def rest(self, rows: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain = [
            _word() == F.col("_word"),
            _bits().bitwiseAND(F.bitwise_not("_bits")) == 0,
        ]
        return (
            _with_key_hash(rows, self.keys)
            .join(F.broadcast(self.words), might_contain, how)
            .drop("_hash")
        )


def _with_key_hash(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*keys))


def _word() -> Column:
    return F.col("_hash").bitwiseAND(_WORDS - 1)


def _bits() -> Column:
    positions = (
        F.shiftright("_hash", offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
