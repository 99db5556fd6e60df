"""Document probabilities under a unigram subword model, summed over all segmentations (Kudo, 2018).

The pieces come from a fixed, existing vocabulary. Their probabilities are initialized from its scores and fitted to
the training texts by expectation maximization (EM). Pieces never cross word boundaries, so a document's lattice is the
concatenation of its word lattices, and the forward recursion runs once per distinct word in the corpus.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    map_batches,
    deduplicate_by_id,
    apply_text_udf,
    materialize_and_cleanup,
)
from tillworks.llm.lattice import Lattice
from tillworks.llm.ragged import (
    Ragged,
    Spans,
    is_space,
    lower_ascii,
    lengths_to_offsets,
)
from tillworks.llm.vocabulary import Vocabulary
from tillworks.operators.skew import join_aggregate, task_count
from tillworks.sources.warehouse import release_materialized

_TEXT_BATCH_BYTES = 1 << 22
_WORD_BATCH_BYTES = 1 << 17
_MAX_FREQUENT_WORD_LENGTH = 32
# Bounds the sort for frequent words: at most N words can each account for 1/N or more of all occurrences.
_MAX_CANDIDATES = 2_000_000
# Total pseudocount of the prior derived from the vocabulary's scores.
_PRIOR_PIECES = 10_000
_METRIC_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column,
    em_steps: int = 2,
    frequent_words: int = 100_000,
) -> DataFrame:
    """Score documents with a model fitted on the rows where `training` is true.

    Returns rows (doc_id, n_tokens, n_known, train_tokens, base_score, score). Tokens are ASCII-lowercased words plus
    one end-of-sequence (EOS) token. `score` is the text's log10 probability under the subword model, `base_score` is
    a word-count baseline with add-0.5 smoothing, and `n_known` counts the tokens seen in training. A null or blank
    text contains only EOS. Without training rows, the vocabulary prior is used. Rows are deduplicated by id, rows
    without an integer id are dropped, and other columns are ignored.

    The top `frequent_words` words are sent in the task closure to avoid shuffling hot keys; the rest are joined.
    """
    docs = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    schema = "word binary, uses long, trained long"
    counts = map_batches(
        docs.drop("doc_id"), _count_words, schema, "text", _TEXT_BATCH_BYTES
    )
    counts = materialize_and_cleanup(
        counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
        )
    )
    eos_count = docs.where("training").count()
    word_count, distinct_count = (
        counts.where("trained > 0")
        .agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*"))
        .first()
    )
    train_tokens = word_count + eos_count
    smoothed_total = train_tokens + 0.5 * (distinct_count + (eos_count > 0) + 1)

    lattice = Lattice(vocabulary)
    partitioned_counts = counts.repartition(task_count(docs.sparkSession), "word")
    piece_log_probs, eos_log_prob = _fit_piece_log_probs(
        lattice, partitioned_counts.where("trained > 0"), eos_count, em_steps
    )
    marginal = apply_text_udf(
        lambda texts: [lattice.log_marginals(texts, piece_log_probs)],
        "word",
        "log double",
        _WORD_BATCH_BYTES,
    )
    lexicon = materialize_and_cleanup(
        partitioned_counts.select(
            "word",
            "uses",
            (F.col("trained") > 0).cast("long").alias("n_known"),
            F.log10((F.col("trained") + 0.5) / smoothed_total).alias("base_score"),
            (marginal["log"] / math.log(10)).alias("score"),
        )
    )
    doc_totals = materialize_and_cleanup(_sum_over_words(docs, lexicon, frequent_words))
    release_materialized(counts, lexicon)
    return doc_totals.select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((eos_count + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
        (F.col("score") + eos_log_prob / math.log(10)).alias("score"),
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode the words, returning the distinct words and each text's indices into them."""
    text = Ragged.of_texts(texts)
    is_word_byte = ~is_space(text.values)
    spans = Spans.of_runs(is_word_byte, text.offsets)
    words = Ragged(
        lower_ascii(text.values[is_word_byte]),
        lengths_to_offsets(spans.ends - spans.starts),
    )
    encoded = words.to_binaries().dictionary_encode()
    return encoded.dictionary.cast(pa.binary()), Ragged(
        encoded.indices.to_numpy(), spans.offsets
    )


def _count_words(batch: pa.RecordBatch) -> list:
    unique_words, word_ids = _encode_words(batch["text"])
    is_training = np.repeat(
        batch["training"].to_numpy(zero_copy_only=False), word_ids.lengths
    )
    return [
        unique_words,
        np.bincount(word_ids.values),
        np.bincount(word_ids.values[is_training], minlength=len(unique_words)),
    ]


def _fit_piece_log_probs(
    lattice: Lattice, counts: DataFrame, eos_count: int, steps: int
) -> tuple[np.ndarray, float]:
    """Fit a single distribution over the pieces and EOS by EM, and return its natural log probabilities.

    Vocabulary scores may be merge ranks rather than log probabilities, so the prior applies Zipf's law to their order.
    """
    prior = 1 / np.arange(10, len(lattice.pieces) + 10)
    prior *= _PRIOR_PIECES / prior.sum()

    def to_log_probs(observed: np.ndarray | float) -> tuple[np.ndarray, float]:
        total = (prior + observed).sum() + eos_count + 1
        return np.log((prior + observed) / total), math.log((eos_count + 1) / total)

    piece_log_probs, eos_log_prob = to_log_probs(0.0)
    for _ in range(steps):
        piece_log_probs, eos_log_prob = to_log_probs(
            _expected_counts(lattice, counts, piece_log_probs)
        )
    return piece_log_probs, eos_log_prob


def _expected_counts(
    lattice: Lattice, counts: DataFrame, piece_log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count across all training words (the E-step)."""

    def compute_batch_counts(batch: pa.RecordBatch) -> list:
        expected = lattice.expected_counts(
            batch["word"], batch["trained"].to_numpy(), piece_log_probs
        )
        return [np.flatnonzero(expected), expected[expected > 0]]

    partial_counts = map_batches(
        counts.select("word", "trained"),
        compute_batch_counts,
        "piece long, uses double",
        "word",
        _WORD_BATCH_BYTES,
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(piece_log_probs)
    )


def _sum_over_words(
    docs: DataFrame, lexicon: DataFrame, frequent_words: int
) -> DataFrame:
    """Count each document's words and sum their lexicon metrics."""
    total_count = lexicon.agg(F.sum("uses")).first()[0] or 0
    candidates = lexicon.where(
        (F.col("uses") >= total_count / _MAX_CANDIDATES)
        & (F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    )
    frequent_lookup = (
        candidates.orderBy(F.desc("uses"), "word").limit(frequent_words).toArrow()
    )
    lookup_words = frequent_lookup["word"].combine_chunks()
    metrics = [
        np.append(frequent_lookup[name].to_numpy(), 0) for name in _METRIC_COLUMNS
    ]

    def sum_frequent_metrics(texts: pa.Array) -> list:
        unique_words, word_ids = _encode_words(texts)
        lookup_indices = (
            pc.index_in(unique_words, lookup_words)
            .fill_null(-1)
            .to_numpy()[word_ids.values]
        )
        rare_ids = word_ids.where(lookup_indices < 0)
        rare_words = pa.ListArray.from_arrays(
            rare_ids.offsets.astype(np.int32), unique_words.take(rare_ids.values)
        )
        return [
            word_ids.lengths,
            *(
                Ragged(values[lookup_indices], word_ids.offsets).reduce()
                for values in metrics
            ),
            rare_words,
        ]

    schema = "n_words long, n_known long, base_score double, score double, rare array<binary>"
    partial_sums = materialize_and_cleanup(
        docs.select(
            "doc_id",
            F.inline(
                F.array(
                    apply_text_udf(
                        sum_frequent_metrics, "text", schema, _TEXT_BATCH_BYTES
                    )
                )
            ),
        )
    )
    rare_metrics = join_aggregate(
        partial_sums.select("doc_id", F.explode("rare").alias("word")),
        lexicon,
        ["word"],
    )
    return (
        partial_sums.drop("rare")
        .unionByName(
            rare_metrics.select("doc_id", F.lit(0).alias("n_words"), *_METRIC_COLUMNS)
        )
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_words", *_METRIC_COLUMNS)))
    )
