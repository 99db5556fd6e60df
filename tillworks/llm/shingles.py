"""Per-task steps of near-duplicate detection: shingling, MinHash half-keys, and clustering within a tile."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillworks.llm.ragged import (
    Ragged,
    Spans,
    is_space,
    lower_ascii,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return distinct 64-bit hashes of each text's `width`-word shingles. Shorter non-blank texts yield one shingle."""
    text = Ragged.of_texts(texts)
    words = Spans.of_runs(~is_space(text.values), text.offsets).hashes(
        lower_ascii(text.values)
    )
    row_starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * len(words), np.uint64)
    padded[concat_ranges(row_starts, words.lengths)] = words.values
    shingle_counts = np.where(
        words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0
    )
    shingle_starts = concat_ranges(row_starts, shingle_counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset:][shingle_starts])
    return Ragged(hashes.view(np.int64), lengths_to_offsets(shingle_counts)).distinct()


@dataclass(frozen=True)
class TensoredMinHash:
    """Tensored MinHash LSH with two collections of `half_keys` half-keys, each combining `minhashes` MinHash values."""

    half_keys: int
    minhashes: int = 4

    @classmethod
    def for_threshold(
        cls, threshold: float, false_negative_rate: float
    ) -> "TensoredMinHash":
        """Choose the fewest half-keys that meet `false_negative_rate` for sets with similarity `threshold`.

        A pair is detected only if it shares a half-key in both collections.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        mismatch_prob = 1 - threshold**cls.minhashes
        return cls(
            math.ceil(math.log(false_negative_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def sketch(self, sets: Ragged) -> list:
        """Return each set's size, 128-bit digest, and half-keys (the first collection followed by the second)."""
        sums = [
            Ragged(part, sets.offsets).reduce()
            for part in (sets.values, mix64(sets.values.view(np.uint64)))
        ]
        digests = (
            np.column_stack([part.view(np.uint64) for part in sums])
            .view(np.uint8)
            .ravel()
        )

        num_keys = 2 * self.half_keys
        multipliers = (
            mix64(np.arange(1, num_keys * self.minhashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes32 = sets.values.astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        signatures = np.zeros((len(multipliers), len(sets)), np.uint64)
        signatures[:, non_empty] = [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
        keys = np.arange(num_keys, dtype=np.uint64)[:, None] << 32
        for minhash_values in signatures.reshape(self.minhashes, num_keys, len(sets)):
            keys = mix64(keys + minhash_values)

        rows = np.arange(len(sets) + 1)
        half_keys = Ragged(keys.T.ravel().view(np.int64), num_keys * rows)
        return [
            sets.lengths,
            Ragged(digests, 16 * rows).to_binaries(),
            half_keys.to_lists(),
        ]


def cluster_similar_sets(
    sets: Ragged, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label in each set's connected component, linking pairs with Jaccard similarity >= `threshold`.

    Shingles unique to one set are only counted; shared ones are encoded in bitsets. The traversal compares each set
    only with unvisited sets, so a cluster of near-duplicates takes a single pass.
    """
    sizes = sets.lengths
    _, shingle_ids, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    shared = Ragged((np.cumsum(is_shared) - 1)[shingle_ids], sets.offsets).where(
        is_shared[shingle_ids]
    )
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = shared.rows * bitsets.shape[1] + (shared.values >> 6)
    np.add.at(bitsets.ravel(), flat_indices, 1 << (shared.values & 63).view(np.uint64))

    candidates = np.flatnonzero(
        shared.lengths * threshold.denominator >= sizes * threshold.numerator
    )
    unvisited = candidates[np.argsort(labels[candidates], kind="stable")]
    component_labels, stack = labels.copy(), []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        current = stack.pop()
        blocks = np.flatnonzero(bitsets[current])
        overlap = np.bitwise_count(
            bitsets[unvisited[:, None], blocks] & bitsets[current, blocks]
        ).sum(axis=1, dtype=np.int64)
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[current] + sizes[unvisited] - overlap) * threshold.numerator
        )
        component_labels[unvisited[is_similar]] = component_labels[current]
        stack.extend(unvisited[is_similar])
        unvisited = unvisited[~is_similar]
    return component_labels
