"""Bloom filter for pre-filtering join inputs to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# The filter is broadcast as at most 2^20 64-bit words, regardless of the number of keys.
_WORD_BITS = 20


class BloomFilter:
    """Single-hash Bloom filter over the keys in `keys_df`. Probe keys must have the same types.

    The false positive rate grows with the number of keys, so an exact join must follow.
    """

    def __init__(self, keys_df: DataFrame, *key: str):
        word_index, bit_mask = _word_and_bit(key)
        words = keys_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bit_mask).alias("sieve_bits")
        )
        self._words = broadcast(words)

    def passed(self, df: DataFrame, *key: str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(self._words, _might_contain(key), "left_semi")

    def held_back(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the complement of `passed`: rows whose key is definitely not in the filter."""
        return df.join(self._words, _might_contain(key), "left_anti")


def _word_and_bit(key: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS), bit_mask


def _might_contain(key: Sequence[str]) -> Column:
    word_index, bit_mask = _word_and_bit(key)
    return (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
