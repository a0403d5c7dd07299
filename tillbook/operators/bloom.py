"""Prefilter a large table with a Bloom filter when the key set is too large to broadcast."""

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

# Memory footprint of one filter block in a broadcast hash table.
_BYTES_PER_BLOCK = 72

_WORDS_PER_BLOCK = 4

# The false positive rate is under 1% at the target load and about 3% at the maximum load.
_KEYS_PER_BLOCK = 20
_MAX_KEYS_PER_BLOCK = 32


def get_num_blocks(key_count: int, max_bytes: int) -> int:
    """Return the block count for ``key_count`` keys, or 0 if no useful filter fits ``max_bytes``."""
    num_blocks = min(1 + key_count // _KEYS_PER_BLOCK, max_bytes // _BYTES_PER_BLOCK)
    return num_blocks if key_count <= num_blocks * _MAX_KEYS_PER_BLOCK else 0


def split(
    df: DataFrame, keys_df: DataFrame, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches for ``keys_df`` and non-matches, without shuffling it.

    The candidates include every row whose key is in ``keys_df``, plus a few false positives.
    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007): a key's hash selects one block
    and sets one bit in each of its words. The broadcast has at most ``num_blocks`` rows.
    """
    key_hash = xxhash64(*keys_df.columns)

    def get_bit_mask(word_idx: int) -> Column:
        bit_position = shiftright(key_hash, 6 * word_idx).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    masks = {
        f"_word_{word_idx}": get_bit_mask(word_idx)
        for word_idx in range(_WORDS_PER_BLOCK)
    }
    block_id = pmod(shiftright(key_hash, 6 * _WORDS_PER_BLOCK), num_blocks)
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    bloom_df = broadcast(keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs))
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    join_condition = [block_id == col("_block"), *bit_checks]
    return df.join(bloom_df, join_condition, "semi"), df.join(
        bloom_df, join_condition, "anti"
    )
