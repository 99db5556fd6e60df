"""Suffix ranking by distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Positions are first sorted and ranked by a short byte prefix. Each later pass sorts them by their own rank and the
rank at a fixed offset ahead, doubling the ranked prefix length. A position with a unique rank can never tie again,
so it is discarded from later passes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.frames import broadcast_if_small, materialize_and_cleanup
from tillworks.sources.warehouse import release_materialized


def find_duplicate_prefixes(
    segments: DataFrame, length: int, first_bytes: int = 25
) -> DataFrame:
    """Return rows (doc_id, start, rank) that include every position whose next `length` bytes also occur elsewhere.

    `segments` has rows (doc_id, origin, bytes); segments of one document must overlap by fewer than `length` bytes.
    Ranks follow the byte order of the prefixes, and are equal if and only if the prefixes are. The first sort compares
    at most `first_bytes` bytes; doubling stops at `length`, or earlier if all ranks are unique.
    """
    lengths = [length]
    while lengths[0] > first_bytes:
        lengths.insert(0, (lengths[0] + 1) // 2)
    offsets = [longer - shorter for shorter, longer in pairwise(lengths)]

    materialized, ranks = _rank_positions(
        _prefixes(segments, lengths[0], offsets), ["prefix"]
    )
    for offset in offsets:
        if ranks.isEmpty():
            break
        lookahead_window = (
            Window.partitionBy("doc_id").orderBy("start").rangeBetween(offset, offset)
        )
        rank_pairs = ranks.select(
            "doc_id",
            "start",
            F.col("rank").alias("head"),
            F.max("rank").over(lookahead_window).alias("tail"),
        )
        previous, (materialized, ranks) = materialized, _rank_positions(
            rank_pairs.where(F.col("tail").isNotNull()), ["head", "tail"]
        )
        release_materialized(previous)
    return ranks


def _prefixes(segments: DataFrame, prefix_length: int, offsets: list[int]) -> DataFrame:
    """Extract `prefix_length` bytes at each position needed for doubling by `offsets`."""
    shifts = {0}
    for offset in offsets:
        shifts |= {shift + offset for shift in shifts}
    last_start = F.length("bytes") - prefix_length - sum(offsets)
    required_positions = F.array_distinct(
        F.concat(
            *(F.sequence(F.lit(shift), last_start + shift) for shift in sorted(shifts))
        )
    )
    return (
        segments.where(last_start >= 0)
        .withColumn("place", F.explode(required_positions))
        .selectExpr(
            "doc_id",
            "origin + place AS start",
            f"substring(bytes, place + 1, {prefix_length}) AS prefix",
        )
    )


def _rank_positions(
    positions: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Sort by `keys` and rank each position by its key's first occurrence. Return the materialized sort and the ranks.

    Positions break ties in the sort, so a hot key can span multiple range partitions. Runs at the partition
    boundaries are then reconciled to one rank per key.
    """
    sorted_positions = positions.orderBy(*keys, "doc_id", "start").withColumn(
        "place", F.monotonically_increasing_id()
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in positions.select(*keys).dtypes
    )
    materialized = materialize_and_cleanup(
        sorted_positions.mapInArrow(
            lambda batches: _rank_partition(batches, keys),
            f"doc_id long, start int, rank long, border struct<{key_schema}>",
        )
    )
    key_window = Window.partitionBy("border")
    boundary_ranks = materialize_and_cleanup(
        materialized.where(F.col("border").isNotNull())
        .select("rank", F.min("rank").over(key_window).alias("shared_rank"))
        .where("rank != shared_rank")
        .distinct()
    )
    ranks = materialized.join(broadcast_if_small(boundary_ranks), "rank", "left")
    return materialized, ranks.select(
        "doc_id", "start", F.coalesce("shared_rank", "rank").alias("rank")
    )


def _rank_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Rank each sorted batch and drop unique keys, always keeping the first and last rows with their key in `border`."""
    for batch in batches:
        key_changed = np.zeros(len(batch) + 1, bool)
        for key in keys:
            key_changed[1:-1] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                zero_copy_only=False
            )
        row_ids = batch["place"].to_numpy()
        ranks = np.maximum.accumulate(np.where(key_changed[:-1], row_ids, row_ids[0]))
        is_candidate = ~(key_changed[:-1] & key_changed[1:])
        candidates = batch.filter(is_candidate)
        is_interior = np.ones(len(candidates), bool)
        is_interior[[0, -1]] = False
        boundary_keys = pa.StructArray.from_arrays(
            [candidates[key] for key in keys], keys, mask=pa.array(is_interior)
        )
        yield pa.record_batch(
            {
                "doc_id": candidates["doc_id"],
                "start": candidates["start"],
                "rank": ranks[is_candidate],
                "border": boundary_keys,
            }
        )
