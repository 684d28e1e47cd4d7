"""Bloom filtering to avoid shuffling rows that cannot match a set of keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of key count. Five million keys give a 1% false positive rate.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    false_positive_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches of ``keys``, using a broadcast Bloom filter.

    Rows with the same key go to the same output, and neither output is shuffled. Each scans ``rows``, so materialize
    it first. Passing the filter's distinct ``false_positive_keys`` makes the split exact. They are also broadcast.
    """
    probed, may_match = _probe_bloom_filter(rows, keys, key)
    if false_positive_keys is not None:
        # Wrap the key in a struct for null-safe equality.
        false_positives = false_positive_keys.select(struct(*key).alias("_mistake"))
        probed = probed.join(
            broadcast(false_positives), struct(*key) == col("_mistake"), "left"
        )
        may_match &= col("_mistake").isNull()
    return probed.filter(~may_match).select(*rows.columns), probed.filter(
        may_match
    ).select(*rows.columns)


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their Bloom filter word, and a predicate that is true for possible matches."""
    if rows.select(*key).dtypes != keys.select(*key).dtypes:
        # Equal values of different types have different hashes.
        return rows, lit(True)
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed, coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
