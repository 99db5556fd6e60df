"""Unsupervised match weights for record linkage, following Fellegi and Sunter (1969) and Winkler (1993).

For each attribute, u is the probability that a non-matching pair agrees on it, estimated from value frequencies,
and m is the same probability for a matching pair. The agreement weight is log2(m / u) and the disagreement weight is
log2((1 - m) / (1 - u)). Members of one household agree on many attributes without being a match, so they form a third
class with probabilities h. m and h are fitted by expectation maximization (EM) over agreement pattern counts.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.identity.agreement import (
    AGREES,
    DIFFERS,
    BASE_ATTRIBUTES,
    generate_candidate_pairs,
    extract_id_attributes,
    with_agreement,
)
from tillworks.sources.literals import literal_table
from tillworks.sources.warehouse import materialize

# Initial h probabilities for EM; every m probability starts at 0.9.
_INITIAL_HOUSEHOLD_PROBS = {
    "email": 0.1,
    "phone": 0.5,
    "first_name": 0.05,
    "last_name": 0.7,
    "street": 0.9,
    "zip": 0.9,
}
_CONVERGENCE_TOLERANCE = 1e-9
# Two ids are compared if they agree on every attribute of any blocking key. Email and phone are always combined with
# part of a name, so a placeholder value shared by many records cannot generate candidate pairs on its own.
BLOCKING_KEYS = (
    ("first_name", "last_name"),
    ("street", "zip"),
    ("email", "last_name"),
    ("phone", "last_name"),
    ("email", "first_name", "zip"),
    ("phone", "first_name", "zip"),
)


@dataclass(frozen=True)
class MatchWeights:
    """The m, h and u probabilities for each of `BASE_ATTRIBUTES`, and the class priors over all id pairs."""

    m: np.ndarray
    h: np.ndarray
    u: np.ndarray
    match_share: float
    housemate_share: float

    def bits(self, probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a class's agreement and disagreement weights, as log2 likelihood ratios against non-matches."""
        return np.log2(probs / self.u), np.log2((1 - probs) / (1 - self.u))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per attribute with its probabilities and weights."""
        rows = list(
            zip(
                BASE_ATTRIBUTES, self.m, self.h, self.u, *self.bits(self.m), strict=True
            )
        )
        return literal_table(
            spark,
            rows,
            ["identifier", "m", "h", "u", "agreement_weight", "disagreement_weight"],
        )

    def weigh(self, comparisons: DataFrame) -> DataFrame:
        """Replace each attribute's agreement level with its weight, and add the total weight and match probability.

        The total includes `household_weight`, a penalty for pairs that look like different members of one household.
        """
        weights = dict(
            zip(
                (f"{name}_weight" for name in BASE_ATTRIBUTES),
                self._evidence(self.m),
                strict=True,
            )
        )
        household_prior = self.housemate_share / (1 - self.match_share)
        weights["household_weight"] = -F.log2(
            1 - household_prior + household_prior * 2.0 ** sum(self._evidence(self.h))
        )
        prior_log_odds = math.log2(self.match_share / (1 - self.match_share))
        return (
            comparisons.withColumns(weights)
            .drop(*BASE_ATTRIBUTES)
            .withColumn("match_weight", sum(map(F.col, weights)))
            .withColumn(
                "match_probability",
                1 / (1 + 2.0 ** (-F.col("match_weight") - prior_log_odds)),
            )
        )

    def _evidence(self, probs: np.ndarray) -> list[Column]:
        return [
            F.when(F.col(name) == AGREES, float(agree_weight))
            .when(F.col(name) == DIFFERS, float(disagree_weight))
            .otherwise(0.0)
            for name, agree_weight, disagree_weight in zip(
                BASE_ATTRIBUTES, *self.bits(probs), strict=True
            )
        ]


def fit_and_score_candidates(records: DataFrame) -> tuple[MatchWeights, DataFrame]:
    """Block the `union_parties` records on `BLOCKING_KEYS`, fit weights to the candidate pairs and score them."""
    attributes = extract_id_attributes(records, BASE_ATTRIBUTES)
    candidates = generate_candidate_pairs(records, BLOCKING_KEYS)
    comparisons = materialize(
        with_agreement(materialize(candidates), attributes, BASE_ATTRIBUTES)
    )
    # Safe to collect: at most 3^6 rows, regardless of the number of pairs.
    patterns = comparisons.groupBy(*BASE_ATTRIBUTES).count().collect()
    pattern_matrix = np.array(sorted(patterns), dtype=float).reshape(
        -1, len(BASE_ATTRIBUTES) + 1
    )
    id_counts = dict(attributes.groupBy("party").agg(F.count_distinct("id")).collect())
    total_pairs = id_counts.get("consumer", 0) * id_counts.get("partner", 0)
    weights = _fit_em(
        pattern_matrix[:, :-1],
        pattern_matrix[:, -1],
        _estimate_u_probabilities(attributes),
        float(total_pairs),
    )
    return weights, weights.weigh(comparisons)


def _estimate_u_probabilities(attributes: DataFrame) -> np.ndarray:
    value_counts = attributes.groupBy("trait", "value").agg(
        F.expr("double(count_if(party = 'consumer')) AS ours"),
        F.expr("double(count_if(party = 'partner')) AS theirs"),
    )
    smoothed_u = F.expr("(sum(ours * theirs) + 1) / (sum(ours) * sum(theirs) + 2)")
    u_probs = dict(value_counts.groupBy("trait").agg(smoothed_u).collect())
    return np.array([u_probs.get(idx, 0.5) for idx in range(len(BASE_ATTRIBUTES))])


def _fit_em(
    levels: np.ndarray,
    pair_counts: np.ndarray,
    u: np.ndarray,
    total_pairs: float,
    max_steps: int = 100_000,
) -> MatchWeights:
    """Run EM until the m and h probabilities converge. Non-candidate pairs are treated as unrelated non-matches."""
    agrees = levels == AGREES
    differs = levels == DIFFERS
    probs = np.array(
        [[0.9] * len(u), [_INITIAL_HOUSEHOLD_PROBS[name] for name in BASE_ATTRIBUTES]]
    )
    priors = np.full(2, (pair_counts.sum() / 3 + 1) / (total_pairs + 3))
    for _ in range(max_steps):
        likelihood_ratios = np.exp(
            agrees @ np.log(probs / u).T + differs @ np.log((1 - probs) / (1 - u)).T
        )
        odds = likelihood_ratios * priors / (1 - priors.sum())
        expected_pairs = (odds / (1 + odds.sum(axis=1, keepdims=True))).T * pair_counts
        prev_probs = probs
        probs = (expected_pairs @ agrees + 1) / (
            expected_pairs @ (agrees | differs) + 2
        )
        priors = (expected_pairs.sum(axis=1) + 1) / (total_pairs + 3)
        if np.abs(probs - prev_probs).max() < _CONVERGENCE_TOLERANCE:
            return MatchWeights(*probs, u, *priors.tolist())
    raise RuntimeError(f"the match weights did not settle in {max_steps} steps")
