"""A blocked Bloom filter built and probed with native Spark functions.

Each key hashes to one 256-bit block and sets two bits in each of the block's four words. The
filter is stored as a table with one row per block, so building it takes one aggregation and
probing it takes one broadcast lookup per key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyworks.session import materialize_to_parquet

_WORD_COLUMNS = ("_word0", "_word1", "_word2", "_word3")
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


class BlockedBloomFilter(NamedTuple):
    """A probabilistic set that allows false positives but no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter from a single-column DataFrame.

        With 16 bits per key, the false positive rate is about 0.15%. The bit array is capped at
        ``max_bytes``, so it is safe to broadcast. Beyond the cap, more keys only raise that rate.
        """
        target_bytes = keys.count() * bits_per_key // 8 + _BLOCK_BYTES
        block_count = max(min(target_bytes, max_bytes) // _BLOCK_BYTES, 1)
        key = col(keys.columns[0])
        blocks = keys.groupBy(_block_index(key, block_count).alias("_block")).agg(
            *(bit_or(mask).alias(word) for word, mask in _bit_masks(key).items())
        )
        return cls(materialize_to_parquet(blocks, "bloom-blocks"), block_count)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, true if ``key_col`` may be in the set. Null keys never match."""
        block_index = _block_index(col(key_col), self.block_count)
        all_bits_set = reduce(
            and_,
            (
                col(word).bitwiseAND(mask) == mask
                for word, mask in _bit_masks(col(key_col)).items()
            ),
        )
        return (
            df.join(broadcast(self.blocks), block_index == col("_block"), "left")
            .withColumn(
                output_col, isnotnull(key_col) & coalesce(all_bits_set, lit(False))
            )
            .drop("_block", *_WORD_COLUMNS)
        )


def _block_index(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's bit mask for each word, using a hash independent of the block index."""
    salted_hash = xxhash64(lit("bits"), key)

    def bit_mask(index: int) -> Column:
        position = shiftright(salted_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
