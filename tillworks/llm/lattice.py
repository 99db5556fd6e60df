"""Subword segmentation lattice with log-space forward-backward recursions."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tillworks.llm.ragged import Ragged, concat_ranges
from tillworks.llm.vocabulary import Vocabulary


class Lattice:
    """A byte trie of vocabulary pieces, with byte fallback so that every word has a segmentation."""

    def __init__(self, vocabulary: Vocabulary):
        by_score = sorted(
            zip(vocabulary.scores, vocabulary.pieces, strict=True),
            key=lambda pair: -pair[0],
        )
        encoded_pieces = [piece.encode() for _, piece in by_score] + [
            bytes([byte]) for byte in range(256)
        ]
        self.pieces = list(dict.fromkeys(encoded_pieces))
        prefixes = dict.fromkeys(
            piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)
        )
        nodes = {b"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self.branches = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def log_marginals(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each space-prefixed word, marginalized over all its segmentations."""
        first_nodes, last_nodes, (starts, ends, piece_ids), depth = self._build(words)
        return _log_path_sums(
            first_nodes, starts, ends, log_probabilities[piece_ids], depth
        )[last_nodes]

    def expected_counts(
        self, words: pa.Array, word_counts: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting words by `word_counts`."""
        first_nodes, last_nodes, (starts, ends, piece_ids), depth = self._build(words)
        scores = log_probabilities[piece_ids]
        forward = _log_path_sums(first_nodes, starts, ends, scores, depth)
        backward = _log_path_sums(last_nodes, ends, starts, scores, -depth)
        word_ids = np.repeat(np.arange(len(words)), last_nodes - first_nodes + 1)[
            starts
        ]
        posteriors = np.exp(
            forward[starts] + scores + backward[ends] - forward[last_nodes][word_ids]
        )
        return np.bincount(
            piece_ids, posteriors * word_counts[word_ids], len(self.pieces)
        )

    def _build(self, words: pa.Array) -> tuple:
        """Return each word's first and last node, the edges (start, end, piece), and each node's offset in its word."""
        text = Ragged.of_texts(words)
        first_nodes = text.offsets[:-1] + 2 * np.arange(len(text))
        last_nodes = first_nodes + text.lengths + 1
        padded_bytes = np.insert(
            text.values, np.repeat(text.offsets, 2)[1:-1], ord(" ")
        )
        has_next_byte = np.ones(len(padded_bytes), bool)
        has_next_byte[last_nodes] = False

        edges = []
        starts = np.flatnonzero(has_next_byte)
        ends = starts
        trie_nodes = np.full(len(starts), -1)
        while len(starts):
            trie_nodes = self.branches.get_indexer(
                trie_nodes * 256 + padded_bytes[ends]
            )
            in_trie = trie_nodes >= 0
            starts = starts[in_trie]
            ends = ends[in_trie] + 1
            trie_nodes = trie_nodes[in_trie]
            is_piece = self.piece_at[trie_nodes] >= 0
            edges.append(
                np.stack(
                    [
                        starts[is_piece],
                        ends[is_piece],
                        self.piece_at[trie_nodes[is_piece]],
                    ]
                )
            )
            can_extend = has_next_byte[ends]
            starts = starts[can_extend]
            ends = ends[can_extend]
            trie_nodes = trie_nodes[can_extend]
        depth = concat_ranges(0, text.lengths + 2)
        return (
            first_nodes,
            last_nodes,
            np.concatenate(edges, axis=1),
            depth.astype(np.min_scalar_type(-depth.max() - 1)),
        )


def _log_path_sums(
    origins: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    depth: np.ndarray,
) -> np.ndarray:
    """Compute the log-sum-exp of path scores from `origins` to each node, vectorized across words at each depth."""
    log_sums = np.full(len(depth), -np.inf)
    log_sums[origins] = 0
    order = np.argsort(depth[sources], kind="stable")
    sources = sources[order]
    targets = targets[order]
    scores = scores[order]
    start = 0
    for end in np.append(np.flatnonzero(np.diff(depth[sources])) + 1, len(sources)):
        next_nodes = targets[start:end]
        log_sums[next_nodes] = np.logaddexp(
            log_sums[next_nodes], log_sums[sources[start:end]] + scores[start:end]
        )
        start = end
    return log_sums
