"""A blocked Bloom filter (Putze, Sanders and Singler 2007) stored as a DataFrame, built and probed with Spark SQL.

A key sets one bit in each of the eight 64-bit words of a single block. Each block is one row, so testing a key
takes a single broadcast join lookup.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr

from recoup.llm.columns import scratch_name

WORDS_PER_BLOCK = 8

# Caps the bit array at 64 MB. More keys raise the false positive rate but never cause false negatives.
MAX_BLOCKS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A sparse Bloom filter of ``size`` blocks, of which ``blocks`` holds only those with at least one bit set."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, bits_per_key: float = 16
    ) -> "BloomFilter":
        """Build a filter from a single column of keys. At 16 bits per key, the false positive rate is about 0.1%."""
        size = min(
            max(math.ceil(num_keys * bits_per_key / (64 * WORDS_PER_BLOCK)), 1),
            MAX_BLOCKS,
        )
        hashed = keys.toDF("key").selectExpr(
            f"{_block_index('key', size)} AS block",
            f"{_bit_selector_hash('key')} AS choices",
        )
        words = (
            expr(f"bit_or({_bit_mask('choices', word)})")
            for word in range(WORDS_PER_BLOCK)
        )
        return cls(hashed.groupBy("block").agg(array(*words).alias("words")), size)

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the filter, plus a few false positives, without shuffling ``df``."""
        block = scratch_name("block")
        selector = scratch_name("choices")
        words = scratch_name("words")
        hashed = df.selectExpr(
            "*",
            f"{_block_index(key, self.size)} AS {block}",
            f"{_bit_selector_hash(key)} AS {selector}",
        )
        all_set = " AND ".join(
            f"{words}[{word}] & {_bit_mask(selector, word)} != 0"
            for word in range(WORDS_PER_BLOCK)
        )
        probed = hashed.join(broadcast(self.blocks.toDF(block, words)), block)
        return probed.filter(all_set).drop(block, selector, words)


def _block_index(key: str, num_blocks: int) -> str:
    return f"pmod(xxhash64(`{key}`), {num_blocks})"


def _bit_selector_hash(key: str) -> str:
    """Build SQL for a second hash, which supplies a six-bit bit index for each word of the block."""
    return f"xxhash64(1, `{key}`)"


def _bit_mask(selector: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright({selector}, {6 * word_index}) & 63))"
