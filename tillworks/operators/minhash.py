"""An approximate similarity join on character trigrams, using MinHash LSH banding.

Each text is shuffled once per band, so it is reduced to a fingerprint: its trigram count and a 128-bit bitmap in
which each trigram flips one bit. The Hamming distance between two bitmaps never exceeds the number of differing
trigrams, so chance collisions can be pruned within each bucket without losing a pair that meets the threshold.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import prevent_inlining
from tillworks.operators.skew import fan_out_join, task_count_for_rows
from tillworks.session import register_pickle_by_value
from tillworks.sources.warehouse import materialize

register_pickle_by_value(__name__)

_FINGERPRINT_SCHEMA = "text string, in_left boolean, in_right boolean, size bigint, low bigint, high bigint"
# Shorter keys reduce shuffle size. A band key collision costs only one fingerprint comparison.
_BAND_BITS = 40
_BAND_ROWS_PER_TASK = 2_000_000
# Fingerprint comparisons take nanoseconds, so replicating rows across tasks only pays off at this many pairs.
_HOT_PAIR_THRESHOLD = 50_000_000


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    recall: float = 0.97,
    band_width: int = 6,
    crowd: int = 2_000,
) -> DataFrame:
    """Return (left_text, right_text, similarity) for pairs whose exact trigram Jaccard index is at least `threshold`.

    Both sides have a `text` column of three or more ASCII characters. A pair exactly at the threshold is found with
    probability `recall`, more similar pairs with higher probability, and identical texts always. Buckets of more
    than `crowd` texts are joined instead of being collected into one row, with the same result.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**band_width))
    tagged = left.select("text", F.lit(True).alias("is_left")).union(
        right.select("text", F.lit(False))
    )
    distinct = tagged.groupBy("text").agg(
        F.expr("any(is_left) AS in_left"), F.expr("any(NOT is_left) AS in_right")
    )
    texts = materialize(distinct.mapInArrow(_add_fingerprints, _FINGERPRINT_SCHEMA))

    num_partitions = task_count_for_rows(
        texts.sparkSession, texts.count() * bands, _BAND_ROWS_PER_TASK
    )
    band_rows = (
        texts.repartition(num_partitions, "text")
        .mapInArrow(
            partial(_add_band_keys, bands=bands, band_width=band_width),
            f"{_FINGERPRINT_SCHEMA}, bands array<bigint>",
        )
        .withColumn("band", F.explode("bands"))
        .drop("text", "bands")
    )
    pairs = _find_candidate_pairs(
        band_rows.repartition(num_partitions, "band"), threshold, crowd
    )
    for side in ("left", "right"):
        text_lookup = texts.where(f"in_{side}").selectExpr(
            f"xxhash64(low, high) {side}_key", f"text {side}_text"
        )
        pairs = pairs.join(text_lookup, f"{side}_key")
    exact_matches = texts.where("in_left AND in_right").select(
        "text", "text", F.lit(1.0)
    )
    return (
        _with_jaccard_similarity(pairs.where("left_text != right_text"))
        .where(F.col("similarity") >= threshold)
        .union(exact_matches)
    )


def _find_candidate_pairs(
    band_rows: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Return distinct (left_key, right_key) hashes of fingerprints that share a band and may meet the threshold."""
    fingerprint = F.struct(*band_rows.columns)
    keys = [
        F.xxhash64(f"{side}.low", f"{side}.high").alias(f"{side}_key")
        for side in ("left", "right")
    ]
    # Use a single shuffle to count bucket sizes, pair rows in small buckets and separate out rows of oversized ones.
    bucket_results = materialize(
        band_rows.withColumn("members", F.count("*").over(Window.partitionBy("band")))
        .where("members > 1")
        .groupBy("band", F.when(F.col("members") > crowd, fingerprint).alias("crowded"))
        .agg(F.collect_list(fingerprint).alias("bucket"))
        .withColumn("left", F.explode("bucket"))
        .withColumn("right", F.explode("bucket"))
        .where(F.col("crowded").isNotNull() | _may_reach_threshold(threshold))
        .select("crowded", *keys)
        .distinct()
    )
    hot_left, hot_right = (
        bucket_results.where(f"crowded.in_{side}").select(
            "crowded.band", F.col("crowded").alias(side)
        )
        for side in ("left", "right")
    )
    joined = fan_out_join(
        hot_left, hot_right, ["band"], hot_pairs=_HOT_PAIR_THRESHOLD
    ).where(_may_reach_threshold(threshold))
    return (
        bucket_results.where("crowded IS NULL")
        .drop("crowded")
        .union(joined.select(*keys))
        .distinct()
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Check that fingerprints `left` and `right` come from those sides and their Jaccard upper bound meets `threshold`."""
    hamming = F.expr(
        "bit_count(left.low ^ right.low) + bit_count(left.high ^ right.high)"
    )
    size_sum = F.col("left.size") + F.col("right.size")
    return (
        F.col("left.in_left")
        & F.col("right.in_right")
        & ((size_sum - hamming) / (size_sum + hamming) >= threshold)
    )


def _with_jaccard_similarity(pairs: DataFrame) -> DataFrame:
    """Return each (left_text, right_text) pair with its exact Jaccard `similarity`."""
    left_trigrams, right_trigrams = (
        F.array_distinct(
            F.regexp_extract_all(f"{side}_text", F.lit("(?s)(?=(...))"))
        ).alias(side)
        for side in ("left", "right")
    )
    return (
        pairs.withColumn(
            "sets", prevent_inlining(F.struct(left_trigrams, right_trigrams))
        )
        .withColumn(
            "shared",
            prevent_inlining(F.size(F.array_intersect("sets.left", "sets.right"))),
        )
        .selectExpr(
            "left_text",
            "right_text",
            "shared / (size(sets.left) + size(sets.right) - shared) AS similarity",
        )
    )


def _add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's distinct trigram count and 128-bit XOR bitmap."""
    for batch in batches:
        trigrams, counts = _extract_trigrams(batch["text"].to_pylist())
        row_trigrams = np.sort(
            np.repeat(np.arange(len(batch), dtype=np.uint64), counts) << 24 | trigrams
        )
        row_trigrams = row_trigrams[
            np.append(True, row_trigrams[1:] != row_trigrams[:-1])
        ]
        sizes = np.bincount((row_trigrams >> 24).astype(np.int64))
        bits, offsets = (
            _hash_trigrams(row_trigrams & 0xFFFFFF).astype(np.int64) >> 25,
            np.cumsum(sizes) - sizes,
        )
        words = (
            np.bitwise_xor.reduceat(
                np.where(bits >> 6 == word, 1 << (bits & 63), 0), offsets
            )
            for word in (0, 1)
        )
        columns = [*batch.columns, *map(pa.array, (sizes, *words))]
        yield pa.record_batch(
            columns, names=[*batch.column_names, "size", "low", "high"]
        )


def _add_band_keys(
    batches: Iterator[pa.RecordBatch], bands: int, band_width: int
) -> Iterator[pa.RecordBatch]:
    """Add each text's LSH band keys."""
    rng = np.random.RandomState(0)
    multipliers = rng.randint(0, 2**32, bands * band_width, np.uint32) | 1
    band_weights = rng.randint(0, 2**63, (bands, band_width), np.int64) | 1
    for batch in batches:
        trigrams, counts = _extract_trigrams(batch["text"].to_pylist())
        hashes, offsets = _hash_trigrams(trigrams), np.cumsum(counts) - counts
        minhashes = np.column_stack(
            [np.minimum.reduceat(hashes * factor, offsets) for factor in multipliers]
        )
        band_hashes = (minhashes.reshape(-1, bands, band_width) * band_weights).sum(
            axis=2
        )
        keys = (band_hashes.view(np.uint64) >> (64 - _BAND_BITS)).view(np.int64)
        band_lists = pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, bands, np.int32), keys.ravel()
        )
        yield pa.record_batch(
            [*batch.columns, band_lists], names=[*batch.column_names, "bands"]
        )


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all trigrams as 24-bit integers, in input order, and the trigram count per text."""
    chars = np.frombuffer("".join(texts).encode("ascii"), np.uint8).astype(np.uint64)
    counts = np.array([len(text) - 2 for text in texts])
    positions = np.arange(counts.sum()) + 2 * np.repeat(np.arange(len(texts)), counts)
    return (
        chars[positions] << 16 | chars[positions + 1] << 8 | chars[positions + 2],
        counts,
    )


def _hash_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return a well-mixed 32-bit hash of each trigram."""
    mixed = trigrams * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 29) * 0xBF58476D1CE4E5B9
    return (mixed >> 32).astype(np.uint32)
