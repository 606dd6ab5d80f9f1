"""Filter a large table by a key set of any size without shuffling the table.

The keys are broadcast as a Bloom filter of bounded size. There are no false negatives, even for
null keys. The false positive rate is about 1% at three million keys and grows beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from duetrail.operators.joins import semi_join

# Maximum number of broadcast rows. Each holds one 64-bit word of the filter; a key sets two bits.
BLOOM_FILTER_WORDS = 1 << 20


def _bloom_word_and_mask(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    return pmod(shiftright(key_hash, 12), lit(BLOOM_FILTER_WORDS)), first_bit.bitwiseOR(
        second_bit
    )


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is false only if the row's key is absent from `keys_df`."""
    word_index, mask = _bloom_word_and_mask(
        [col(key).cast(df.schema[key].dataType) for key in on]
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    flagged = df.join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    ).withColumn(flag_col, might_contain)
    return flagged.drop("_word", "_bits")


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, plus all rows of any false positive keys."""
    return with_bloom_flag(df, keys_df, on, "_passes").where("_passes").drop("_passes")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run `semi_join` after a Bloom prefilter to minimize the shuffle. `keys_df` is scanned twice."""
    return semi_join(bloom_filter_rows(df, keys_df, on), keys_df, on)
