"""A quality classifier trained by positive-unlabelled (PU) learning on trusted texts and an unlabelled crawl.

The crawl mixes positive (high-quality) and negative (low-quality) texts. Its positive fraction, the class prior, is
estimated by the best-bin method (Garg et al. 2021). Subtracting the positives' contribution from the crawl loss gives
an unbiased estimate of the negative-class loss, which is clamped at zero to prevent overfitting (Kiryo et al. 2017).

The risk and its gradient are aggregated over the full crawl in a few passes. Between passes, many small
variance-reduced steps start from those aggregates and use a pilot sample only to estimate how they change (Johnson and
Zhang 2013). The next pass accepts the update only if the risk on the full crawl has decreased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from warmtrace.llm.adam import Adam
from warmtrace.llm.corpus import text_hash, select_texts
from warmtrace.llm.signals import SIGNALS, signal_ratio, compute_text_signals
from warmtrace.llm.sums import quantize, sum_vectors
from warmtrace.scratch import materialize
from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum number of trusted rows used to fit the weights. Prior estimation uses all rows.
SAMPLE_ROWS = 20_000
PILOT_ROWS = 10_000

# Each feature is the ratio of two signals, expanded into a linear spline basis at the knots.
_DENOMINATORS = {
    "n_digits": "word_chars",
    "n_words": "word_chars",
    "n_dup_lines": "n_lines",
}
_RATIOS = [
    (name, _DENOMINATORS.get(name, "n_words"))
    for name in SIGNALS
    if name != "word_chars"
]
_KNOTS = (0.0, 0.3, 0.6)

_STEPS, _LEARNING_RATE, _PENALTY = 400, 0.05, 1e-4
_PASSES, _PASS_STEPS = 4, 100
_SCORE_BINS, _PRIOR_RISK = 1000, 0.1
_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model over surface text features. ``prior`` is the positive fraction of the training crawl."""

    weights: np.ndarray
    prior: float

    def score(self) -> Column:
        """Return the probability that a ``compute_quality_features`` row is high quality, or 0 if it has no words."""
        terms = (
            term * float(weight)
            for term, weight in zip(_spline_terms(), self.weights, strict=True)
        )
        return when(col("n_words") > 0, 1 / (1 + exp(-sum(terms)))).otherwise(0.0)


def _spline_terms() -> list[Column]:
    ratios = [
        least(signal_ratio(numerator, denominator), lit(1.0))
        for numerator, denominator in _RATIOS
    ]
    return [
        lit(1.0),
        *(greatest(ratio - knot, lit(0.0)) for ratio in ratios for knot in _KNOTS),
    ]


def _with_terms(features: DataFrame) -> DataFrame:
    return features.select(array(*_spline_terms()).alias("terms"))


def _to_design_matrix(terms: pa.Array) -> np.ndarray:
    return terms.flatten().to_numpy().reshape(-1, 1 + len(_RATIOS) * len(_KNOTS))


def _sample_terms(features: DataFrame, max_rows: int) -> np.ndarray:
    """Return the design matrix for the rows with the smallest hashes, a sample independent of partitioning."""
    row_hash = pmod(xxhash64("doc_id", "text_hash"), _HASH_RANGE)
    sample_df = features.filter(
        row_hash < _HASH_RANGE * 1.2 * max_rows / max(features.count(), 1)
    )
    return _to_design_matrix(
        _with_terms(sample_df.orderBy(row_hash).limit(max_rows))
        .toArrow()["terms"]
        .combine_chunks()
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _gradient_descent(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int = _STEPS,
    lr: float = _LEARNING_RATE,
) -> np.ndarray:
    optimizer = Adam(weights.copy())
    for step in range(steps):
        optimizer.step(
            grad_fn(optimizer.weights) + _PENALTY * optimizer.weights,
            lr * (1 - step / steps),
        )
    return optimizer.weights


def _fit_balanced_logistic(trusted: np.ndarray, crawl: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted versus unlabelled rows to rank texts by quality."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(crawl @ weights) @ crawl / len(crawl) - _sigmoid(
            -(trusted @ weights)
        ) @ trusted / len(trusted)

    return _gradient_descent(compute_gradient, np.zeros(trusted.shape[1]))


def estimate_prior(trusted: DataFrame, unlabelled: DataFrame, score: Column) -> float:
    """Estimate the positive fraction of the unlabelled data from the scores (0 to 1) of all rows in both DataFrames.

    Above a threshold that excludes all negatives, the fraction of unlabelled rows equals the prior times the fraction
    of trusted rows. The estimate uses the threshold that minimises the upper confidence bound on that ratio.
    """

    def compute_tail(df: DataFrame) -> tuple[np.ndarray, float]:
        counts = np.zeros(_SCORE_BINS + 1)
        for bin_index, count in (
            df.groupBy(floor(score * _SCORE_BINS)).count().collect()
        ):
            counts[bin_index] = count
        return np.cumsum(counts[::-1]) / counts.sum(), math.sqrt(
            math.log(4 / _PRIOR_RISK) / (2 * counts.sum())
        )

    (trusted_tail, trusted_error), (crawl_tail, crawl_error) = compute_tail(
        trusted
    ), compute_tail(unlabelled)
    best_bin = np.argmax(trusted_tail / (crawl_tail + trusted_error + crawl_error))
    return float(min(crawl_tail[best_bin] / trusted_tail[best_bin], 1.0))


def mean_score(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a vector holding the mean score over a design matrix, followed by its gradient."""
    scores = _sigmoid(terms @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ terms) / len(terms)


def _score_sums(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[np.ndarray]:
    for terms in (_to_design_matrix(batch["terms"]) for batch in batches):
        # Avoid a matrix product so that floating-point rounding does not depend on a row's position in the batch.
        scores = _sigmoid((terms * weights).sum(axis=1, keepdims=True))
        yield quantize(
            np.hstack([np.ones_like(scores), scores, scores * (1 - scores) * terms])
        ).sum(axis=0)


def mean_score_of_table(features: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute ``mean_score`` over all rows of a ``compute_quality_features`` DataFrame in a single scan."""
    sums = sum_vectors(
        _with_terms(features), partial(_score_sums, weights=weights), len(weights) + 2
    )
    return sums[1:] / sums[0]


def non_negative_risk(
    trusted_stats: np.ndarray, crawl_stats: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and the update gradient, given each dataset's ``mean_score``.

    If the estimated negative-class loss is below zero, it is clamped to 0 and the update only pushes it back up.
    """
    negative_class_loss = crawl_stats - prior * trusted_stats
    gradient = (
        -negative_class_loss
        if negative_class_loss[0] < 0
        else negative_class_loss - prior * trusted_stats
    )
    return (
        prior * (1 - trusted_stats[0]) + max(negative_class_loss[0], 0.0),
        gradient[1:],
    )


def _minimize_risk(
    positives: np.ndarray,
    pilot: np.ndarray,
    unlabelled: DataFrame,
    prior: float,
    weights: np.ndarray,
) -> np.ndarray:
    def compute_gradient(current_weights: np.ndarray) -> np.ndarray:
        estimate = mean_score(pilot, current_weights) + correction
        estimate[0] += correction[1:] @ (current_weights - weights)
        return non_negative_risk(
            mean_score(positives, current_weights), estimate, prior
        )[1]

    correction, best_risk, lr = np.zeros(len(weights) + 1), math.inf, _LEARNING_RATE
    for steps in (_STEPS, *[_PASS_STEPS] * _PASSES):
        proposed = _gradient_descent(compute_gradient, weights, steps, lr)
        exact = mean_score_of_table(unlabelled, proposed)
        risk = (
            non_negative_risk(mean_score(positives, proposed), exact, prior)[0]
            + _PENALTY / 2 * proposed @ proposed
        )
        if risk < best_risk:
            weights, best_risk, correction = (
                proposed,
                risk,
                exact - mean_score(pilot, proposed),
            )
        else:
            lr /= 4
    return weights


def compute_quality_features(documents: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id``, ``text_hash`` and signals. Null ids and duplicate rows are preserved.

    Each text is processed in memory by a single task, using about 20 times the size of the text.
    """
    return materialize(compute_text_signals(select_texts(documents, text_hash())))


def fit_quality_classifier(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    pilot_rows: int = PILOT_ROWS,
) -> QualityClassifier:
    """Fit a classifier on two ``compute_quality_features`` DataFrames, estimating the class prior if not provided.

    ``sample_rows`` caps the number of trusted rows used to fit the weights; all unlabelled rows are used. If either
    input is empty, training is skipped and every text with words scores 0.5.
    """
    positives = _sample_terms(trusted, sample_rows)
    pilot = _sample_terms(unlabelled, pilot_rows)
    if not len(positives) or not len(pilot):
        return QualityClassifier(
            np.zeros(positives.shape[1]), 0.5 if prior is None else prior
        )
    initial_weights = _fit_balanced_logistic(positives, pilot)
    if prior is None:
        prior = estimate_prior(
            trusted, unlabelled, QualityClassifier(initial_weights, 0.5).score()
        )
    return QualityClassifier(
        _minimize_risk(positives, pilot, unlabelled, prior, initial_weights), prior
    )
