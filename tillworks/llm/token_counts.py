"""Vectorized byte-pair encoding (BPE) token counts.

Each batch of texts is split into pre-tokens, and the distinct ones are stored as a ragged array of symbols. In each
iteration, every sequence merges its own lowest-rank pair in one vectorized step. The remaining symbols are the tokens.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import apply_text_udf
from tillworks.llm.ragged import Ragged, code_points, lengths_to_offsets
from tillworks.llm.vocabulary import SPACE_MARK, Vocabulary

_NO_MERGE = np.iinfo(np.int32).max
# The first code points that take two, three and four bytes of UTF-8.
_UTF8_BOUNDARIES = (0x80, 0x800, 0x10000)
# One merge per iteration is quadratic in sequence length, so longer sequences use an equivalent heap-based algorithm.
_MAX_VECTORIZED_LENGTH = 256


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with the SentencePiece BPE token count of the full `text`.

    Null and empty texts have zero tokens. No BOS or EOS token is added, special tokens are treated as plain text, and
    an out-of-vocabulary character counts as one token per UTF-8 byte. Pairs of equal rank merge leftmost first.
    Rows are processed independently, without a shuffle. An existing `output_col` is overwritten.
    """
    merger = PairMerger(vocabulary)
    result = apply_text_udf(
        lambda texts: [merger.count(texts)],
        F.make_valid_utf8("text"),
        "tokens long",
        1 << 22,
    )
    return docs.withColumn(output_col, result["tokens"])


class PairMerger:
    """Applies BPE merge rules: adjacent symbols merge if they form a vocabulary piece, highest score first."""

    def __init__(self, vocabulary: Vocabulary):
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)
        }
        self.unknown = len(piece_to_id)
        merges = {
            self._pair(piece_to_id[piece[:split]], piece_to_id[piece[split:]]): piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        char_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        # A failed lookup returns -1, which indexes the sentinel appended to each lookup table.
        self.pairs, self.merged = pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), self.unknown]
        )
        self.letters, self.letter_ids = pd.Index(list(char_to_id), np.int32), np.array(
            [*char_to_id.values(), self.unknown]
        )
        self.ranks = np.append(
            np.unique(np.negative(vocabulary.scores), return_inverse=True)[1], _NO_MERGE
        )
        self.spans_words = any(" " in piece.lstrip(" ") for piece in piece_to_id)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        chars = code_points(Ragged.of_texts(encoded.dictionary))
        symbols = self.letter_ids[self.letters.get_indexer(chars.values)]
        extra_bytes = np.where(
            symbols == self.unknown,
            np.searchsorted(_UTF8_BOUNDARIES, chars.values, "right"),
            0,
        )
        counts = (
            self._survivors(Ragged(symbols, chars.offsets))
            + Ragged(extra_bytes, chars.offsets).reduce()
        )
        return Ragged(counts[encoded.indices.to_numpy()], offsets).reduce()

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens and each text's offset into them.

        A pre-token is a word with its leading spaces, or the whole text if vocabulary pieces can span words.
        """
        text = Ragged.of_texts(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = text.lengths > 0
        data = np.insert(text.values, text.offsets[:-1][non_empty], ord(" "))
        offsets = text.offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(data, boundaries).to_binaries(), np.searchsorted(
            boundaries, offsets
        )

    def _survivors(self, sequences: Ragged) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all merges."""
        counts = sequences.lengths
        is_short = counts <= _MAX_VECTORIZED_LENGTH
        symbols = sequences.values[np.repeat(is_short, counts)]
        active = np.flatnonzero(is_short)
        for row in np.flatnonzero(~is_short):
            counts[row] = self._survivors_by_heap(
                sequences.values[sequences.offsets[row] : sequences.offsets[row + 1]]
            )

        offsets = lengths_to_offsets(counts[active])
        merged_ids = self._join(symbols, np.roll(symbols, -1))
        while len(active):
            merged_ids[offsets[1:] - 1] = self.unknown
            best = np.minimum.reduceat(
                self.ranks[merged_ids] << 32 | np.arange(len(merged_ids)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            symbols[positions] = merged_ids[positions]
            keep_mask = np.repeat(can_merge, counts[active])
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            merged_ids = merged_ids[keep_mask]
            active = active[can_merge]
            counts[active] -= 1
            local_positions = positions - offsets[:-1][can_merge]
            offsets = lengths_to_offsets(counts[active])
            stale_idx = np.concatenate(
                [offsets[:-1] + local_positions - 1, offsets[:-1] + local_positions]
            )
            merged_ids[stale_idx] = self._join(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )
        return counts

    def _survivors_by_heap(self, sequence: np.ndarray) -> int:
        symbols = [self.unknown, *sequence.tolist(), self.unknown]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap, count = [], len(sequence)

        def push_candidate(pos: int) -> None:
            pair = self._pair(symbols[pos], symbols[next_pos[pos]])
            if pair in self.pairs:
                piece_id = int(self.merged[self.pairs.get_loc(pair)])
                heapq.heappush(heap, (int(self.ranks[piece_id]), pos, pair, piece_id))

        for pos in range(1, count):
            push_candidate(pos)
        while heap:
            _, pos, pair, piece_id = heapq.heappop(heap)
            right = next_pos[pos]
            if pair == self._pair(symbols[pos], symbols[right]):
                symbols[pos], symbols[right] = piece_id, self.unknown
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                count -= 1
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return count

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self.unknown + 1) + right

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or `unknown` if it has no merge rule."""
        return self.merged[self.pairs.get_indexer(self._pair(left, right))]
