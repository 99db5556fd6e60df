"""A Bloom filter that drops most non-matching rows before a join shuffles them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import materialize

# A key sets one bit in each 64-bit word of its block. At this load the false positive rate is about 3%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 32


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast split-block Bloom filter using one byte per key. An exact join must follow to drop false positives."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        max_blocks: int = 2**20,
        count: int | None = None,
    ) -> "BloomFilter":
        """Build a filter on the 64-bit hash `key`. `df` is read twice unless `count` is given to size the filter.

        `max_blocks` caps the broadcast size, by default at a 32 MB bitset. Keys beyond that capacity are still
        inserted and only raise the false positive rate.
        """
        count = df.count() if count is None else count
        num_blocks = min(max(math.ceil(count / _KEYS_PER_BLOCK), 1), max_blocks)
        # Raw hashes are cheaper to shuffle than the sparse blocks each task's partial aggregation would produce.
        hashes = df.select(key.alias("_hash")).repartition(_block_index(num_blocks))
        word_aggs = (F.bit_or(mask).alias(word_col) for word_col, mask in _bit_masks())
        return cls(
            hashes.groupBy(_block_index(num_blocks).alias("_block")).agg(*word_aggs),
            num_blocks,
        )

    def stored(self) -> "BloomFilter":
        """Return a materialized copy of the filter for reuse across batches."""
        return replace(self, blocks=materialize(self.blocks))

    def sift(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose `key` was inserted, plus a few false positives, without a shuffle."""
        filtered = df.withColumn("_hash", key).join(
            F.broadcast(self.blocks), _block_index(self.size) == F.col("_block")
        )
        for word_col, mask in _bit_masks():
            filtered = filtered.where(F.col(word_col).bitwiseAND(mask) != 0)
        return filtered.select(*df.columns)


def _block_index(num_blocks: int) -> Column:
    """Scale the upper 32 bits of the hash to a block index.

    Modulo is avoided because its result is nullable, so Spark would add a null check to every scan.
    """
    return F.shiftright(F.shiftrightunsigned("_hash", 32) * num_blocks, 32)


def _bit_masks() -> Iterator[tuple[str, Column]]:
    """Yield each word's column name and a single-bit mask selected by six bits of the hash."""
    for word_index in range(_WORDS_PER_BLOCK):
        yield f"_word_{word_index}", F.expr(
            f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))"
        )
