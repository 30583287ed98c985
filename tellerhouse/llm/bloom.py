"""A blocked Bloom filter implemented with DataFrame operations.

All bits of a key lie in one 256-bit block (Putze, Sanders and Singler, 2007). The filter is therefore a table with
one row per block, built by an aggregation, and a probe reads a single row.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.runtime import store

MAX_BLOCKS = 1 << 20
_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(4)]
_BITS_PER_WORD = 2
_KEYS_PER_BLOCK = 16


def _block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bit_masks(key: str) -> list[Column]:
    """Return the key's bit mask for each 64-bit word of its block."""
    key_hash = F.xxhash64(key, F.lit("bits"))

    def build_bit_mask(index: int) -> Column:
        bit_position = (
            F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    bits = [build_bit_mask(i) for i in range(len(_WORD_COLUMNS) * _BITS_PER_WORD)]
    return [
        reduce(lambda a, b: a.bitwiseOR(b), bits[word :: len(_WORD_COLUMNS)])
        for word in range(len(_WORD_COLUMNS))
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``block_count`` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter with 16 bits per row, giving a false positive rate of about 0.1%.

        The size is capped at ``max_blocks`` blocks (32 MB by default), so the filter can always be broadcast. Beyond
        16 million rows the false positive rate increases, but there are never false negatives.
        """
        block_count = min(max(math.ceil(df.count() / _KEYS_PER_BLOCK), 1), max_blocks)
        words = [
            F.bit_or(mask).alias(word)
            for mask, word in zip(_bit_masks(key), _WORD_COLUMNS)
        ]
        return cls(
            store(
                df.groupBy(_block_index(key, block_count).alias("_bloom_block")).agg(
                    *words
                )
            ),
            block_count,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter, using a broadcast join to avoid a shuffle."""
        candidates = df.join(
            F.broadcast(self.blocks),
            _block_index(key, self.block_count) == F.col("_bloom_block"),
        )
        for mask, word in zip(_bit_masks(key), _WORD_COLUMNS):
            candidates = candidates.filter(mask.bitwiseAND(F.bitwise_not(word)) == 0)
        return candidates.drop("_bloom_block", *_WORD_COLUMNS)
