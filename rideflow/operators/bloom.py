"""A blocked Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

All bits of a value lie in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building the filter is an aggregation by word, and a membership test is one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rideflow.operators.joins import lookup_join

# Two bytes per value, for a false positive rate of about 0.5%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a column's Bloom filter: ``word_no``, its ``bits``, and the filter size in ``words``."""
    (num_distinct,) = df.agg(approx_count_distinct(column)).first()
    num_words = num_distinct // VALUES_PER_WORD + 1
    return df.groupBy(_word_index(column, num_words).alias("word_no")).agg(
        bit_or(_bit_mask(column)).alias("bits"),
        lit(num_words).cast("bigint").alias("words"),
    )


def might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add a membership flag, with occasional false positives but no false negatives."""
    (num_words,) = bloom_filter.select("words").first() or (1,)
    probes = df.withColumn("word_no", _word_index(column, num_words))
    unset_bits = _bit_mask(column).bitwiseAND(bitwise_not("bits"))
    return (
        lookup_join(probes, bloom_filter.select("word_no", "bits"), ["word_no"])
        .withColumn(flag_col, unset_bits.eqNullSafe(0))
        .drop("word_no", "bits")
    )


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bit_mask(column: str) -> Column:
    """Return the value's 64-bit mask. Each six-bit slice of a second hash selects a bit to set."""
    second_hash = xxhash64(lit(1), column)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
