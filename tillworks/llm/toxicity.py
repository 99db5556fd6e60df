"""Toxicity classification using noisy-OR multiple-instance learning (Viola, Platt and Zhang, 2005).

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its words, the document score
is 1 - prod(1 - sentence score), and the weights are fitted through that product using only document-level labels.
The sentence scores then locate the toxic content.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    broadcast_if_small,
    map_batches,
    deduplicate_labels,
    apply_text_udf,
    sample_by_id,
    materialize_and_cleanup,
)
from tillworks.llm.ragged import (
    Ragged,
    Spans,
    hash_slices,
    is_space,
    lower_ascii,
    lengths_to_offsets,
)
from tillworks.sources.warehouse import release_materialized

# Word prefixes of these byte lengths are also features, so the model recognizes inflections not seen in training.
_STEM_BYTES = (4, 5, 6, 7)
_UNTRAINED_BIAS = -20.0
_BIAS_PRIOR = 0.05
# Training accounts for label noise. Labellers can miss a toxic sentence, so a document still contributes gradient
# after one sentence explains its label. They also produce a few false positives, which no sentence has to explain.
_LABELLER_RECALL = 0.7
_LABELLER_FALSE_POSITIVE_RATE = 0.005
# A feature is eligible if documents containing it have at least this many times the baseline odds of being toxic.
_MIN_ODDS_RATIO = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: the logit is `bias` plus the `weights` of the hashed `features` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array, sentence_threshold: float) -> list:
        """Return each text's toxicity probability and its sentences that score at least `sentence_threshold`."""
        text = Ragged.of_texts(texts)
        sentences, sentence_idx, feature_idx = _feature_occurrences(text, self.features)
        logits = self.bias + np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.starts)
        )
        hazards = np.logaddexp(0, logits)
        probs = -np.expm1(-hazards)
        flagged = Ragged(np.arange(len(logits)), sentences.offsets).where(
            probs >= sentence_threshold
        )
        starts = sentences.starts[flagged.values]
        ends = sentences.ends[flagged.values]
        doc_starts = text.offsets[flagged.rows]
        snippets = [
            text.values[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, ends)
        ]
        offending = pa.StructArray.from_arrays(
            [
                starts - doc_starts,
                ends - doc_starts,
                probs[flagged.values],
                pa.array(snippets, pa.string()),
            ],
            ["start", "end", "score", "sentence"],
        )
        scores = 0.0 - np.expm1(-Ragged(hazards, sentences.offsets).reduce())
        return [
            scores,
            pa.ListArray.from_arrays(flagged.offsets.astype(np.int32), offending),
        ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 10_000,
    max_features: int = 4_096,
    l1_penalty: float = 10.0,
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, toxic), using at most `max_per_class` documents from each class.

    Documents are sampled by id hash and reweighted to the true class proportions. Spark selects the `max_features`
    features most associated with toxicity; only their occurrences in the sample are collected to the driver, never
    the texts. Each weight's L1 cost is `l1_penalty` divided by the squared surprisal, in nats, of the feature's toxic
    document count. Null labels are skipped. With no toxic examples, the model flags nothing.
    """
    docs = docs.select("doc_id", "text")
    valid_labels = materialize_and_cleanup(
        deduplicate_labels(labels, "toxic").join(docs, "doc_id", "semi")
    )
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())
    if not class_counts[1]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _UNTRAINED_BIAS)
    clean, toxic = (
        sample_by_id(valid_labels.where(F.col("label") == label), max_per_class)
        for label in (0, 1)
    )
    sample = materialize_and_cleanup(
        docs.join(
            broadcast_if_small(materialize_and_cleanup(clean.union(toxic))), "doc_id"
        ).distinct()
    )
    sample_counts = np.array(
        [min(class_counts[label], max_per_class) for label in (0, 1)]
    )
    features, support = _select_features(
        sample, sample_counts[1] / sample_counts.sum(), max_features
    )

    def encode_bags(texts: pa.Array) -> list:
        sentences, sentence_idx, feature_idx = _feature_occurrences(
            Ragged.of_texts(texts), features
        )
        occurrences = Ragged(
            feature_idx, np.searchsorted(sentence_idx, sentences.offsets)
        )
        local_sentence_idx = Ragged(
            sentence_idx - sentences.offsets[occurrences.rows], occurrences.offsets
        )
        return [
            np.diff(sentences.offsets),
            local_sentence_idx.to_lists(),
            occurrences.to_lists(),
        ]

    bag = apply_text_udf(
        encode_bags, "text", "size int, sentence array<int>, feature array<int>"
    )
    bags = (
        sample.select("doc_id", "label", F.inline(F.array(bag)))
        .where("size > 0")
        .toArrow()
        .sort_by("doc_id")
    )
    release_materialized(valid_labels, sample)
    class_weights = np.array([class_counts[0], class_counts[1]]) / np.maximum(
        sample_counts, 1
    )
    surprisal = support * np.log((sample_counts.sum() + 1) / sample_counts[1])
    return ToxicityModel(
        features,
        *_fit_noisy_or(
            bags, class_weights / class_weights[1], l1_penalty / surprisal**2
        ),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `offending`, the flagged sentences.

    Each flagged sentence includes its UTF-8 byte offsets, score and text. A sentence ends at a line break, or at '.',
    '!' or '?' followed by a space. Texts that are null or contain no words score 0. Rows are scored independently,
    without a shuffle. Existing `score` and `offending` columns are overwritten.
    """
    result = apply_text_udf(
        lambda texts: model.score(texts, sentence_threshold),
        "text",
        "score double, offending array<struct<start: int, end: int, score: double, sentence: string>>",
    )
    return docs.withColumns(
        {"score": result["score"], "offending": result["offending"]}
    )


def _sentence_features(text: Ragged) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the sentence spans, plus the sentence index and hash of every word and stem."""
    data = lower_ascii(text.values)
    after_terminator = np.append(
        False, (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    after_terminator[text.offsets] = False
    segments = Spans.of_runs(
        (data != ord("\n")) & ~(after_terminator[:-1] & is_space(data)), text.offsets
    )
    words = Spans.of_runs(
        (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80), text.offsets
    )
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + size) for size in _STEM_BYTES),
    ]
    hashes = [
        hash_slices(data, words.starts, end, seed) for seed, end in enumerate(ends)
    ]
    segment_idx = np.searchsorted(segments.starts, words.starts, "right") - 1
    is_first_word = np.diff(segment_idx, prepend=-1) > 0
    non_empty_idx = segment_idx[is_first_word]
    sentence_idx = np.cumsum(is_first_word) - 1
    sentences = Spans(
        segments.starts[non_empty_idx],
        segments.ends[non_empty_idx],
        np.searchsorted(non_empty_idx, segments.offsets),
    )
    return (
        sentences,
        np.tile(sentence_idx, len(ends)),
        np.concatenate(hashes).view(np.int64),
    )


def _feature_occurrences(
    text: Ragged, features: np.ndarray
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the sentence spans and the sorted, distinct (sentence index, feature index) pairs as two arrays."""
    sentences, sentence_idx, hashes = _sentence_features(text)
    feature_idx = pd.Index(features).get_indexer(hashes)
    pairs = np.unique(
        sentence_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
    )
    return sentences, pairs >> 32, pairs & 0xFFFFFFFF


def _count_doc_frequencies(batch: pa.RecordBatch) -> list:
    """Return each feature's hash and its document frequency, overall and among toxic documents."""
    sentences, sentence_idx, hashes = _sentence_features(Ragged.of_texts(batch["text"]))
    feature_idx, unique_hashes = pd.factorize(hashes)
    pairs = pd.unique(
        Ragged(sentences.starts, sentences.offsets).rows[sentence_idx] << 32
        | feature_idx
    )
    feature_idx = pairs & 0xFFFFFFFF
    labels = batch["label"].to_numpy()[pairs >> 32]
    return [unique_hashes, np.bincount(feature_idx), np.bincount(feature_idx, labels)]


def _select_features(
    sample: DataFrame, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Return the features most significantly associated with toxicity, and their toxic document counts."""
    counts = map_batches(
        sample,
        _count_doc_frequencies,
        "feature long, holders long, toxic long",
        "text",
        1 << 21,
    )
    ranked_features = (
        counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 2")
        .where(
            F.col("toxic") * (1 - toxic_rate)
            >= F.expr("holders - toxic") * toxic_rate * _MIN_ODDS_RATIO
        )
        .orderBy(
            (
                (F.col("toxic") - F.col("holders") * toxic_rate) / F.sqrt("holders")
            ).desc(),
            "feature",
        )
    )
    return (
        np.array(
            ranked_features.select("feature", "toxic").take(max_features), np.int64
        )
        .reshape(-1, 2)
        .T
    )


def _fit_noisy_or(
    bags: pa.Table,
    class_weights: np.ndarray,
    penalties: np.ndarray,
    num_steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias that maximize the penalized likelihood of the labels.

    A document's hazard h is the sum of its sentences' softplus scores, and it is toxic with probability
    1 - exp(-h). Each step is a multiplicative update based on the ratio of the gradient's positive and negative
    parts. Features that explain many documents grow fastest, explaining away rare words that only co-occur with them.
    """
    labels = bags["label"].to_numpy()
    sizes = bags["size"].to_numpy()
    occurrences = bags["feature"].combine_chunks()
    feature_idx = occurrences.flatten().to_numpy()
    bag_idx = occurrences.value_parent_indices().to_numpy()
    global_sentence_idx = (
        lengths_to_offsets(sizes)[bag_idx]
        + bags["sentence"].combine_chunks().flatten().to_numpy()
    )
    _, first_idx, sentence_idx = np.unique(
        global_sentence_idx, return_index=True, return_inverse=True
    )
    sentence_to_bag = bag_idx[first_idx]
    num_featureless = sizes - np.bincount(sentence_to_bag, minlength=len(sizes))

    weights, bias = np.ones(len(penalties)), -8.0
    for _ in range(num_steps):
        hazards, slopes = _flag_hazard(
            bias + np.bincount(sentence_idx, weights[feature_idx], len(sentence_to_bag))
        )
        base_hazard, base_slope = _flag_hazard(bias)
        bag_hazards = (
            np.bincount(sentence_to_bag, hazards, len(sizes))
            + num_featureless * base_hazard
            + _LABELLER_FALSE_POSITIVE_RATE
        )
        grad_parts = []
        for bag_grad in (
            class_weights[1] * labels / np.expm1(bag_hazards.clip(max=50)),
            class_weights[0] * (1 - labels),
        ):
            sentence_grad = bag_grad[sentence_to_bag] * slopes
            bias_grad = (
                sentence_grad.sum() + (bag_grad * num_featureless).sum() * base_slope
            )
            grad_parts.append(
                (
                    np.bincount(feature_idx, sentence_grad[sentence_idx], len(weights)),
                    bias_grad + _BIAS_PRIOR,
                )
            )
        (pos_grad, pos_bias_grad), (neg_grad, neg_bias_grad) = grad_parts
        weights *= ((pos_grad + 1e-9) / (neg_grad + penalties)) ** (
            0.25 / np.maximum(weights, 1)
        )
        bias += 0.25 * np.log(pos_bias_grad / neg_bias_grad)
    return weights, float(bias)


def _flag_hazard(logits: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Return each sentence's hazard of getting its document labelled toxic, and the derivative w.r.t. the logit."""
    probs = np.exp(-np.logaddexp(0, -logits))
    return -np.log1p(-_LABELLER_RECALL * probs), _LABELLER_RECALL * probs * (
        1 - probs
    ) / (1 - _LABELLER_RECALL * probs)
