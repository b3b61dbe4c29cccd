"""Weakly supervised classification of candidate PII spans, with no labelled examples.

Based on Ratner et al., "Data Programming", 2016. For each kind, expectation-maximisation estimates
the labelers' accuracies from their agreement. The posteriors are the soft labels for a logistic
classifier, which also uses features that the labelers do not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    forall,
    inline_outer,
    lit,
    zip_with,
)

from tablemend.llm.columns import typed_literal, let, text_or_empty
from tablemend.llm.linear import fit_logistic, sigmoid
from tablemend.llm.privacy.candidates import (
    CONTEXT_FEATURES,
    LABELERS,
    SPAN_FEATURES,
    candidates,
)
from tablemend.llm.privacy.kinds import KINDS

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITIES = np.array([0.75, 0.8, 0.85])
_PRIOR_VOTES = 20

# Keep accuracies above chance to prevent label switching.
_RELIABILITY_RANGE = (0.55, 0.99)

# Logit of the soft label for a candidate on which all labelers abstain.
_NO_VOTE_LOGIT = -3.0

_ITERATIONS = 100
_RIDGE = 0.1

_NUM_FEATURES = len(SPAN_FEATURES) + len(CONTEXT_FEATURES)


@dataclass(frozen=True)
class SpanModel:
    """Labeler ``reliabilities`` and classifier ``weights`` for each of the ``KINDS``.

    There is one weight per signal, plus a final one that applies when all labelers abstain.
    """

    reliabilities: list[list[float]]
    weights: list[list[float]]

    def accepts(self, candidate: Column) -> Column:
        """Return whether the candidate is classified as PII."""
        abstained = forall(
            F.slice(candidate.signals, 1, len(LABELERS)), lambda vote: vote == 0
        )
        inputs = array_append(candidate.signals, abstained.cast("int"))
        weights = typed_literal(self.weights, "array<array<double>>")[candidate.kind]
        terms = zip_with(inputs, weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term) > 0


def fit_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Fit the model to the candidates in all texts, falling back to the priors if there are none.

    Spark counts each combination of kind and signals, and the model is fitted to those counts.
    There are at most 3 ** 3 * 2 ** 6 combinations per kind, regardless of corpus size. Base spans
    are always reported, so they are excluded from training.
    """
    spans_df = docs.select(inline_outer(let(text_or_empty(text_column), candidates)))
    signal_counts = sorted(
        spans_df.groupBy("base", "kind", "signals").count().collect(), key=repr
    )
    fitted_params = []
    for kind_index in range(len(KINDS)):
        rows = [row for row in signal_counts if row.kind == kind_index and not row.base]
        signals = np.array([row.signals for row in rows]).reshape(
            -1, len(LABELERS) + _NUM_FEATURES
        )
        fitted_params.append(
            _fit_kind(signals, np.array([row["count"] for row in rows]))
        )
    return SpanModel(*map(list, zip(*fitted_params)))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, weighting rows by ``counts``."""
    reliabilities = _PRIOR_RELIABILITIES
    for _ in range(_ITERATIONS):
        posteriors = sigmoid(votes @ _logit(reliabilities))[:, None]
        num_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        num_votes = counts @ (votes != 0)
        estimate = (num_correct + _PRIOR_VOTES * _PRIOR_RELIABILITIES) / (
            num_votes + _PRIOR_VOTES
        )
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
    return reliabilities


def _fit_kind(
    signals: np.ndarray, counts: np.ndarray
) -> tuple[list[float], list[float]]:
    votes = signals[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    inputs = np.column_stack([signals, ~votes.any(axis=1)])
    label_model = np.concatenate(
        [_logit(reliabilities), np.zeros(_NUM_FEATURES), [_NO_VOTE_LOGIT]]
    )
    posteriors = sigmoid(inputs @ label_model)
    # Use half the label model's weights as the prior so the features help explain the posteriors.
    weights = fit_logistic(inputs, posteriors, counts, label_model / 2, _RIDGE)
    return reliabilities.tolist(), weights.tolist()


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))
