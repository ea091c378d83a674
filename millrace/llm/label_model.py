"""Weak supervision from labeler votes, based on Dawid and Skene (1979) and Ratner et al., "Data Programming" (2016).

Candidates with identical evidence are interchangeable, so both models train on one weighted row per distinct evidence
pattern. The row count is bounded by the number of labelers and features, not by the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Priors for labeler accuracy and the positive rate, and their strength as a pseudo-count of candidates.
PRIOR_ACCURACY = 0.9
PRIOR_SHARE = 0.2
PRIOR_WEIGHT = 20
# Assume that labelers are better than random and that a candidate with no votes is more likely negative than
# positive. Without these bounds the two classes are not identifiable from the likelihood.
ACCURACY_RANGE = (0.6, 0.99)
SHARE_RANGE = (0.05, 0.4)


class CandidateEvidence(NamedTuple):
    """A candidate's kind, labeler votes and binary features."""

    kind: int
    votes: tuple[int, ...]
    """One vote per labeler: 1 for positive, -1 for negative, 0 to abstain."""
    traits: tuple[int, ...]
    """Binary features used only by the classifier."""


@dataclass(frozen=True)
class LabelModel:
    """A model of each labeler's accuracy, excluding abstentions, and each candidate kind's positive rate."""

    accuracies: Sequence[float]
    shares: Sequence[float]

    @classmethod
    def fit(
        cls,
        counts: Mapping[CandidateEvidence, int],
        labelers: int,
        kinds: int,
        steps: int = 100,
    ) -> LabelModel:
        """Estimate accuracies and positive rates from labeler agreement using expectation-maximisation.

        Only candidates with multiple votes are used. A single vote says nothing about agreement, so including it would
        create a feedback loop that, on a large corpus, drives down every labeler's estimated accuracy.
        """
        counts = {
            evidence: count
            for evidence, count in counts.items()
            if sum(map(abs, evidence.votes)) > 1
        }
        model = cls([PRIOR_ACCURACY] * labelers, [PRIOR_SHARE] * kinds)
        for _ in range(steps):
            by_labeler, by_kind = [[] for _ in range(labelers)], [
                [] for _ in range(kinds)
            ]
            for evidence, count in counts.items():
                posterior = model.posterior(evidence)
                by_kind[evidence.kind].append((posterior, count))
                for observations, vote in zip(by_labeler, evidence.votes, strict=True):
                    if vote:
                        observations.append(
                            (posterior if vote > 0 else 1 - posterior, count)
                        )
            model = cls(
                [
                    _estimate_rate(observations, PRIOR_ACCURACY, ACCURACY_RANGE)
                    for observations in by_labeler
                ],
                [
                    _estimate_rate(observations, PRIOR_SHARE, SHARE_RANGE)
                    for observations in by_kind
                ],
            )
        return model

    def posterior(self, evidence: CandidateEvidence) -> float:
        """Return the probability that a candidate is positive, given its kind and votes."""
        log_odds = sum(
            vote * _logit(accuracy)
            for vote, accuracy in zip(evidence.votes, self.accuracies, strict=True)
        )
        return _sigmoid(_logit(self.shares[evidence.kind]) + log_odds)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression that accepts a candidate if the weighted sum of its kind, votes and traits is positive."""

    kind_weights: Sequence[float]
    vote_weights: Sequence[float]
    trait_weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        counts: Mapping[CandidateEvidence, int],
        label_model: LabelModel,
        traits: int,
        epochs: int = 100,
    ) -> SpanClassifier:
        """Fit to the label model's confidence-weighted pseudo-labels using coordinate-wise Newton steps.

        Trait weights are learnt from high-confidence candidates and then resolve those with inconclusive votes.
        An L2 penalty shrinks the weights towards the label model, which therefore still dominates for rare evidence.
        """
        initial = {
            "kind": map(_logit, label_model.shares),
            "vote": map(_logit, label_model.accuracies),
            "trait": [0.0] * traits,
        }
        prior = {
            (group, i): weight
            for group, weights in initial.items()
            for i, weight in enumerate(weights)
        }
        posteriors = [label_model.posterior(evidence) for evidence in counts]
        sample_weights = [
            count * abs(2 * p - 1)
            for count, p in zip(_balance_counts(counts), posteriors, strict=True)
        ]
        weights = dict(prior)
        margins = [0.0] * len(counts)
        columns = defaultdict(list)
        for row, evidence in enumerate(counts):
            for feature, value in _features(evidence).items():
                columns[feature].append((row, value))
                margins[row] += prior[feature] * value
        for feature, column in list(columns.items()) * epochs:
            penalty = PRIOR_WEIGHT + 0.1 * sum(sample_weights[row] for row, _ in column)
            gradient = penalty * (prior[feature] - weights[feature])
            curvature = penalty
            for row, value in column:
                gradient += (
                    sample_weights[row]
                    * value
                    * ((posteriors[row] > 0.5) - _sigmoid(margins[row]))
                )
                curvature += sample_weights[row] / 4
            weights[feature] += gradient / curvature
            for row, value in column:
                margins[row] += value * gradient / curvature
        return cls(
            *(
                [weight for (name, _), weight in weights.items() if name == group]
                for group in initial
            )
        )


def _balance_counts(counts: Mapping[CandidateEvidence, int]) -> Iterator[float]:
    """Yield counts rescaled so that, within each kind, candidates without votes do not outweigh those with votes.

    Otherwise, on a heading-heavy corpus, the model would learn that capitalised words are never names despite the votes.
    """
    totals = Counter()
    for evidence, count in counts.items():
        totals[evidence.kind, any(evidence.votes)] += count
    for evidence, count in counts.items():
        yield count * min(
            totals[evidence.kind, True] / totals[evidence.kind, any(evidence.votes)], 1
        )


def _features(evidence: CandidateEvidence) -> dict[Hashable, int]:
    groups = {"vote": evidence.votes, "trait": evidence.traits}
    nonzero = {
        (group, i): value
        for group, values in groups.items()
        for i, value in enumerate(values)
        if value
    }
    return {("kind", evidence.kind): 1, **nonzero}


def _estimate_rate(
    observations: Sequence[tuple[float, int]], prior: float, bounds: tuple[float, float]
) -> float:
    successes = PRIOR_WEIGHT * prior + sum(
        probability * count for probability, count in observations
    )
    return min(
        max(
            successes / (PRIOR_WEIGHT + sum(count for _, count in observations)),
            bounds[0],
        ),
        bounds[1],
    )


def _logit(chance: float) -> float:
    return math.log(chance / (1 - chance))


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
