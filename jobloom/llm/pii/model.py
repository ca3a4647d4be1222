"""Train a span classifier from labeler votes using weak supervision, with no labelled data.

Spark counts candidates by feature vector across the corpus. Each entity type has at most 64 vote patterns, 6 length
buckets and 128 context hash buckets, so the aggregated table stays under half a million rows for any corpus. Both
training stages need only this table: expectation-maximisation (EM) estimates each labeler's reliability, and a
logistic regression is then fitted to the resulting probabilistic labels.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.arrays import let
from jobloom.llm.columns import or_empty
from jobloom.llm.pii.labelers import ENTITY_TYPES, LABELERS, candidates

# Prior reliability of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_RANGE = 0.5, 0.99
# Sample weight of the extra training rows with masked votes, which make the classifier learn from other features.
MASKED_VOTES_WEIGHT = 0.25

_LENGTH_BUCKETS = 6
_CONTEXT_HASH_BUCKETS = 128
_ABSTAIN = 1
_FEATURE_SIZES = [3] * len(LABELERS) + [_LENGTH_BUCKETS, _CONTEXT_HASH_BUCKETS]
_L2_PENALTY = 0.01
_EM_STEPS, _CLASSIFIER_STEPS = 200, 100


def _extract_features(candidate: Column) -> Column:
    """Build the feature vector: entity type, each labeler's vote plus one, length bucket and previous word's hash."""
    previous_word = F.lower(
        F.regexp_extract(candidate.before, r"(\p{L}++)\P{L}*+\z", 1)
    )
    values = (
        F.array_position(F.lit(list(ENTITY_TYPES)), candidate.kind) - 1,
        *(labeler(candidate) + _ABSTAIN for labeler in LABELERS.values()),
        F.least(F.floor(F.log2(F.length(candidate.value))), F.lit(_LENGTH_BUCKETS - 1)),
        F.pmod(F.xxhash64(previous_word), F.lit(_CONTEXT_HASH_BUCKETS)),
    )
    return F.array(*(value.cast("int") for value in values))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their candidate counts.

    The true labels are latent. The E-step computes their posteriors from the current reliabilities, and the M-step
    updates the reliabilities from the expected agreement. Patterns with a single vote are uninformative and ignored.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        posteriors = _sigmoid(votes @ _log_odds(reliabilities))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES),
            *RELIABILITY_RANGE,
        )
    return reliabilities


def _fit_classifier(
    features: np.ndarray, counts: np.ndarray, reliabilities: np.ndarray
) -> list[np.ndarray]:
    """Fit one weight per feature, entity type and value using block coordinate descent with Newton steps.

    Weights are initialised from the vote-only model and regularised towards it, so feature values unseen in the
    corpus fall back to the labelers' votes. Candidates with no votes are labelled as non-PII.
    """
    votes = features[:, 1 : 1 + len(LABELERS)] - _ABSTAIN
    has_votes = votes.any(axis=1)
    labels = np.where(has_votes, _sigmoid(votes @ _log_odds(reliabilities)), 0.0)
    masked_features = features[has_votes]
    masked_features[:, 1 : 1 + len(LABELERS)] = _ABSTAIN
    features, labels = np.vstack([features, masked_features]), np.append(
        labels, labels[has_votes]
    )
    counts = np.append(counts, MASKED_VOTES_WEIGHT * counts[has_votes])

    indices = [
        features[:, 0] * size + values
        for size, values in zip(_FEATURE_SIZES, features[:, 1:].T)
    ]
    priors = [np.zeros(len(ENTITY_TYPES) * size) for size in _FEATURE_SIZES]
    priors[: len(LABELERS)] = [
        np.tile([-logit, 0, logit], len(ENTITY_TYPES))
        for logit in _log_odds(reliabilities)
    ]
    weights = [prior.copy() for prior in priors]
    logits = sum(weight[index] for weight, index in zip(weights, indices))
    for _ in range(_CLASSIFIER_STEPS):
        for i, (weight, prior, index) in enumerate(zip(weights, priors, indices)):
            predicted = _sigmoid(logits)
            gradient = np.bincount(
                index, counts * (labels - predicted), len(weight)
            ) - _L2_PENALTY * (weight - prior)
            hessian = (
                np.bincount(index, counts * predicted * (1 - predicted), len(weight))
                + _L2_PENALTY
            )
            step = np.clip(gradient / hessian, -1, 1)
            if i < len(LABELERS):
                step[_ABSTAIN::3] = 0
            weight += step
            logits += step[index]
    return weights


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a candidate's votes, length and context, with the reliabilities used to train it."""

    reliabilities: dict[str, float]
    weights: list[list[float]]

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> "SpanClassifier":
        """Fit on all candidates in ``docs``. If there are none, every labeler keeps the prior reliability."""
        features_df = docs.select(
            F.explode_outer(
                F.transform(candidates(or_empty(text)), _extract_features)
            ).alias("features")
        )
        feature_counts = [
            row
            for row in features_df.groupBy("features").count().collect()
            if row.features
        ]
        table = np.array(
            sorted([*features, count] for features, count in feature_counts), np.int64
        )
        table = table.reshape(-1, len(_FEATURE_SIZES) + 2)
        features, counts = table[:, :-1], table[:, -1]
        reliabilities = estimate_reliabilities(
            features[:, 1 : 1 + len(LABELERS)] - _ABSTAIN, counts
        )
        weights = _fit_classifier(features, counts, reliabilities)
        return cls(
            dict(zip(LABELERS, reliabilities.tolist())),
            [weight.tolist() for weight in weights],
        )

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""

        def compute_logit(features: Column) -> Column:
            tables = (
                F.expr(f"array({', '.join(f'{weight!r}D' for weight in table)})")
                for table in self.weights
            )
            indices = (
                features[0] * size + features[i]
                for i, size in enumerate(_FEATURE_SIZES, 1)
            )
            return sum(table[index] for table, index in zip(tables, indices))

        return 1 / (1 + F.exp(-let(_extract_features(candidate), compute_logit)))
