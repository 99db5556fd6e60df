"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. That score is combined with a prior from the other documents under the
same path, which is shrunk toward the rest of the host, which in turn is shrunk toward the corpus mean. Each level's
shrinkage is estimated from its between-group variance, so sites with few documents carry less weight than large ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.llm.frames import (
    broadcast_if_small,
    deduplicate_labels,
    apply_text_udf,
    sample_by_id,
    materialize_and_cleanup,
)
from tillworks.llm.ragged import Ragged, Spans, is_space, lower_ascii
from tillworks.operators.skew import join_aggregate

_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
_MAX_LOG_ODDS = 12.0
# Bounds on a level's prior strength, in documents. The upper bound applies when groups differ no more than by chance.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on linear splines of text statistics. `base_rate` is the fraction of positive labels."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_rate: float

    def probabilities(self, texts: pa.Array) -> list:
        """Predict the probability of high quality from each text alone. Texts without words get the minimum."""
        features = text_statistics(texts)
        log_odds = np.where(
            features[:, 0] > 0,
            _spline_basis(features, self.knots, self.scales) @ self.weights,
            -np.inf,
        )
        return [_sigmoid(log_odds)]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text: word count, word and line lengths, repetition, and byte class ratios."""
    text = Ragged.of_texts(texts)
    data = text.values
    space_mask = is_space(text.values)
    words = Spans.of_runs(~space_mask, text.offsets).hashes(lower_ascii(data))
    lines = Spans.of_runs(data != ord("\n"), text.offsets).hashes(data)
    byte_class_masks = [
        (data - ord("a") < 26) | (data >= 0x80),
        data - ord("A") < 26,
        data - ord("0") < 10,
        (data == ord(".")) | (data == ord(",")),
        space_mask,
    ]
    counts = [
        Ragged(mask.view(np.uint8), text.offsets).reduce(dtype=np.int32)
        for mask in byte_class_masks
    ]
    byte_count, word_count, line_count = (
        np.maximum(rows.lengths, 1) for rows in (text, words, lines)
    )
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log(byte_count / word_count),
            np.log(word_count / line_count),
            words.distinct().lengths / word_count,
            words.where(~words.changes()).lengths / word_count,
            lines.distinct().lengths / line_count,
            *(count / byte_count for count in [*counts, text.lengths - sum(counts)]),
        ]
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, l2_penalty: float = 1.0
) -> TextClassifier:
    """Fit the text classifier to `labels` (doc_id, quality), using at most `max_rows` rows sampled by id hash.

    Only a dozen features per sampled document are collected to the driver. Null labels are skipped. If there are
    no labels, every text with words gets a probability of 0.5.
    """
    docs = docs.select("doc_id", "text")
    matched_labels = materialize_and_cleanup(
        deduplicate_labels(labels, "quality").join(docs, "doc_id", "semi")
    )
    sampled_labels = broadcast_if_small(
        materialize_and_cleanup(sample_by_id(matched_labels, max_rows))
    )
    features_col = apply_text_udf(
        lambda texts: [list(text_statistics(texts))], "text", "statistics array<double>"
    )
    sample = (
        docs.join(sampled_labels, "doc_id")
        .select("doc_id", "label", features_col["statistics"].alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    empty_text_features = text_statistics(pa.array([""]))
    targets = sample["label"].to_numpy()
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, empty_text_features.shape[1])
    )
    reference_features = features if len(targets) else empty_text_features
    knots = np.quantile(reference_features, _KNOT_QUANTILES, axis=0)
    scales = reference_features.std(axis=0) + 0.01
    weights = _fit_logistic(_spline_basis(features, knots, scales), targets, l2_penalty)
    return TextClassifier(
        knots, scales, weights, float(targets.sum() + 1) / (len(targets) + 2)
    )


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host of a URL without a leading 'www.' or 'm.', or null if the URL is malformed."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_section(url: ColumnOrName) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: ColumnOrName, path: ColumnOrName
) -> DataFrame:
    """Return (doc_id, text_score, host_prior, path_prior, score) per input row, as probabilities of high quality.

    `text_score` is the classifier output. The priors are posterior means of beta-binomial models over all text
    scores. Both exclude the document itself, and the host prior also excludes its path. `score` is `path_prior`
    updated by the classifier's likelihood ratio. Null and blank texts get the minimum text score. Rows without a
    host fall back to the corpus mean, and rows without a path fall back to their host. Duplicate rows are counted
    separately. Other columns are ignored.
    """
    text_score = apply_text_udf(classifier.probabilities, "text", "chance double")[
        "chance"
    ]
    host, path = (
        F.col(level) if isinstance(level, str) else level for level in (host, path)
    )
    scored = materialize_and_cleanup(
        docs.select(
            "doc_id",
            host.isNotNull().alias("located"),
            F.xxhash64(host).alias("host"),
            F.xxhash64(path).alias("path"),
            text_score.alias("text_score"),
        )
    )
    # Sum as decimals so the result does not depend on partitioning.
    decimal_score = F.col("text_score").cast("decimal(10, 9)")
    path_stats = materialize_and_cleanup(
        scored.groupBy("located", "host", "path").agg(
            F.count("*").alias("n"),
            F.sum(decimal_score).alias("good"),
            F.sum(decimal_score * decimal_score).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").cast("double").alias("host_good")
    )
    site_stats = materialize_and_cleanup(
        join_aggregate(path_stats, host_stats, ["host"])
    )
    mean, host_strength, path_strength = _estimate_priors(site_stats)

    host_prior = f"(host_good - good + {host_strength * mean}D) / (host_n - n + {host_strength}D)"
    # Uncertainty in the host estimate weakens the prior for its paths.
    effective_strength = (
        f"1 / (1 / {path_strength}D + 1 / (host_n - n + {host_strength}D))"
    )
    path_prior = f"(greatest(good - text_score, 0) + {effective_strength} * host_prior) / (n - 1 + {effective_strength})"
    odds = f"text_score / (1 - text_score) * path_prior / (1 - path_prior) * {1 / classifier.base_rate - 1}D"
    return (
        join_aggregate(scored, site_stats.drop("located"), ["host", "path"])
        .withColumn("host_prior", F.expr(f"if(located, {host_prior}, {mean}D)"))
        .withColumn("path_prior", F.expr(f"if(located, {path_prior}, {mean}D)"))
        .selectExpr(
            "doc_id",
            "text_score",
            "host_prior",
            "path_prior",
            f"1 - 1 / (1 + {odds}) AS score",
        )
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths with a nested analysis of variance (ANOVA)."""
    mean = site_stats.agg(
        F.try_divide(F.sum("good"), F.sum("n")).cast("double")
    ).first()[0]
    sums = (
        site_stats.where("located")
        .selectExpr(
            "sum(n) AS docs",
            "count(*) AS paths",
            "round(sum(n / host_n)) AS hosts",
            "double(sum(squares)) - sum(pow(good, 2) / n) AS within_paths",
            "sum(pow(good, 2) / n - good * host_good / host_n) AS between_paths",
            "sum(good * host_good / host_n) - pow(sum(good), 2) / sum(n) AS between_hosts",
            "sum(pow(n, 2) / host_n) AS path_mass",
            "sum(pow(n, 2)) / sum(n) AS path_size",
            "sum(double(n) * host_n) / sum(n) AS host_size",
        )
        .first()
    )
    if not sums.docs:
        return mean or 0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares / weight, 0) if weight > 1e-6 else 0

    def to_prior_strength(variance: float) -> float:
        return (
            float(f"{np.clip(residual_var / variance, *_PRIOR_STRENGTH_BOUNDS):.6g}")
            if variance
            else _PRIOR_STRENGTH_BOUNDS[1]
        )

    residual_var = (
        estimate_variance(sums.within_paths, sums.docs - sums.paths)
        if sums.docs > sums.paths
        else mean * (1 - mean)
    )
    path_var = estimate_variance(
        sums.between_paths - (sums.paths - sums.hosts) * residual_var,
        sums.docs - sums.path_mass,
    )
    explained = (sums.hosts - 1) * residual_var + (
        sums.path_mass - sums.path_size
    ) * path_var
    host_var = estimate_variance(
        sums.between_hosts - explained, sums.docs - sums.host_size
    )
    return mean, to_prior_strength(host_var), to_prior_strength(path_var)


def _spline_basis(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Build a linear spline basis: an intercept, the median-centered features, and their hinge terms at each knot."""
    hinge_terms = [np.maximum(features - knot, 0) / scales for knot in knots]
    return np.hstack(
        [
            np.ones((len(features), 1)),
            (features - knots[len(knots) // 2]) / scales,
            *hinge_terms,
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method with step halving. The loss is convex, so this converges."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - l2_penalty * weights
        )
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < 1e-6:
            return weights
