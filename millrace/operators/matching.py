"""Semi-join filters that restrict a large table to the keys in a smaller load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, so this bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 2_000_000

# Each Bloom filter block is eight 64-bit words, so this caps the bit array at 64 MB.
MAX_FILTER_BLOCKS = 2**20
_BLOOM_WORD_INDICES = range(8)
# Keys per block that give false positive rates of 1 in 130 and 1 in 3, respectively.
_ROOMY, _FULL = 48, 128


def filter_by_keys(
    df: DataFrame, load: DataFrame, key: Sequence[str], load_size: int
) -> DataFrame:
    """Return the rows of `df` whose `key` occurs in `load`, plus rare hash collisions.

    `load_size` is an upper bound on the row count of `load`. Small loads are broadcast, so `df` is
    not shuffled. Up to about 130 million keys, a Bloom filter drops most rows before the shuffle.
    `load_size` affects the query plan, not the result.
    """
    key_hash = F.xxhash64(*key)
    load_keys_df = load.select(key_hash.alias("_wanted"))
    if load_size <= MAX_BROADCAST_KEYS:
        return df.join(
            F.broadcast(load_keys_df), key_hash == F.col("_wanted"), "left_semi"
        )
    if load_size <= MAX_FILTER_BLOCKS * _FULL:
        df = bloom_filter_by_keys(df, load, key, load_size)
    return df.join(load_keys_df.distinct(), key_hash == F.col("_wanted"), "left_semi")


def bloom_filter_by_keys(
    df: DataFrame, load: DataFrame, key: Sequence[str], load_size: int
) -> DataFrame:
    """Return the rows whose `key` occurs in `load`, plus false positives, without shuffling `df`.

    Uses a split-block Bloom filter stored in a table of bounded size. Each key hashes to one row
    (block) and to one bit in each of that row's words.
    """
    key_hash = F.xxhash64(*key)
    block_index = F.pmod(
        key_hash, F.lit(min(load_size // _ROOMY + 1, MAX_FILTER_BLOCKS))
    )

    def build_bit_mask(word: int) -> Column:
        bit_index = (
            F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    blocks_df = load.groupBy(block_index.alias("_block")).agg(
        *(
            F.bit_or(build_bit_mask(word)).alias(f"_word{word}")
            for word in _BLOOM_WORD_INDICES
        )
    )
    bit_checks = (
        F.col(f"_word{word}").bitwiseAND(build_bit_mask(word)) != 0
        for word in _BLOOM_WORD_INDICES
    )
    might_contain = reduce(and_, bit_checks, block_index == F.col("_block"))
    return df.join(F.broadcast(blocks_df), might_contain, "left_semi")
