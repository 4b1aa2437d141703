"""Quality filtering by weak supervision (Dawid and Skene 1979; Ratner et al. 2016).

Each rule is a labeling function that votes for or against a text, or abstains. Rule accuracies are estimated without
ground-truth labels, by running expectation-maximisation (EM) on the votes across the whole corpus. Texts are then
filtered on their posterior probability of being good, so a single incorrect vote does not remove a text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, lit, when

from warmtrace.functions.numeric import double_array
from warmtrace.llm.corpus import text_hash, select_texts, drop_rejected
from warmtrace.llm.signals import compute_text_signals
from warmtrace.scratch import materialize, materialize_result

# Fitting collects one count per vote pattern to the driver, so rule sets that could exceed this limit are rejected.
MAX_PATTERNS = 1 << 20

_ABSTAIN, _FOR, _AGAINST = range(3)


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes against a text if ``bad`` is true, else for it if ``good`` is true, else abstains.

    Both are SQL conditions on the columns of ``signals.SIGNALS``, and either may be omitted.
    """

    name: str
    bad: str | None = None
    good: str | None = None

    def vote(self) -> Column:
        """Return the rule's vote: 0 to abstain, 1 for the text and 2 against it."""
        is_bad, is_good = (
            expr(condition or "false") for condition in (self.bad, self.good)
        )
        return when(is_bad, _AGAINST).when(is_good, _FOR).otherwise(_ABSTAIN)


RULES = (
    Rule("symbols", bad="n_symbols > 0.25 * n_words"),
    Rule("symbol_words", bad="n_symbol_words > 0.15 * n_words"),
    Rule("letters", bad="n_letter_words < 0.7 * n_words"),
    Rule("digits", bad="n_digits > 0.4 * word_chars"),
    Rule("capitals", bad="n_upper_words > 0.4 * n_words"),
    Rule("exclamations", bad="n_exclamations > 0.3 * n_words"),
    Rule("word_length", bad="word_chars < 3 * n_words or word_chars > 12 * n_words"),
    Rule("doubled_words", bad="n_doubled_words > 0.2 * n_words"),
    Rule("top_word", bad="n_words >= 20 and n_top_word > 0.25 * n_words"),
    Rule("vocabulary", bad="n_words >= 20 and n_distinct_words < 2 * sqrt(n_words)"),
    Rule("repeated_lines", bad="n_dup_lines > 0.5 * n_lines"),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.5 * n_words",
        good="n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.65 * n_words",
        good="n_plain_words > 0.8 * n_words",
    ),
    Rule(
        "stop_words",
        bad="n_words >= 20 and n_stop_words < 0.08 * n_words",
        good="n_stop_words > 0.12 * n_words and n_stop_words < 0.6 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words >= 50 and n_sentence_ends < 0.01 * n_words",
        good="n_sentence_ends > 0.02 * n_words and n_sentence_ends < 0.3 * n_words",
    ),
)

# Hard filter for texts that are too short or too repetitive for the votes to be meaningful.
REJECT_CONDITION = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

# Prior rates of votes for and against a good text (first row) and a bad one (second row). The prior is weighted as a
# few documents plus a small fraction of the corpus, so that EM does not split a clean corpus into two classes.
_PRIOR_RATES = np.array([[0.85, 0.02], [0.3, 0.3]])
_PRESUMED_DOCUMENTS, _PRESUMED_SHARE = 10, 0.01

_MOST_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class priors for good and bad texts (``shares``) and each rule's vote probabilities per class (``rates``)."""

    rules: Sequence[Rule]
    shares: np.ndarray
    rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_good, joint_bad = self.shares[:, None, None] * self.rates
        accuracy = (joint_good[:, _FOR] + joint_bad[:, _AGAINST]) / (
            joint_good + joint_bad
        )[:, [_FOR, _AGAINST]].sum(axis=1)
        return dict(
            zip((rule.name for rule in self.rules), accuracy.tolist(), strict=True)
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds that a text is good, and the log-likelihood ratio for each rule and vote."""
        good_rates, bad_rates = self.rates
        ratios = np.divide(
            good_rates, bad_rates, out=np.ones_like(good_rates), where=bad_rates > 0
        )
        return math.log(self.shares[0] / self.shares[1]), np.log(ratios)

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its signals."""
        prior, weights = self.log_odds()
        terms = (
            double_array(rule_weights)[rule.vote()]
            for rule, rule_weights in zip(self.rules, weights, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def _add_abstain_rates(rates: np.ndarray) -> np.ndarray:
    return np.concatenate([1 - rates.sum(axis=-1, keepdims=True), rates], axis=-1)


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all rows. A single scan counts the vote patterns, and EM runs on those counts."""
    vote_mask = np.array([(bool(rule.good), bool(rule.bad)) for rule in rules])
    if (
        not rules
        or not vote_mask.any(axis=1).all()
        or np.prod(1.0 + vote_mask.sum(axis=1)) > MAX_PATTERNS
    ):
        raise ValueError(
            f"every rule needs a condition, and together they may vote in {MAX_PATTERNS} ways at most"
        )
    pattern = sum(rule.vote().cast("long") * 3**i for i, rule in enumerate(rules))
    patterns = (
        signals.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = np.array(
        [patterns["pattern"].to_numpy() // 3**i % 3 for i in range(len(rules))]
    )
    counts = patterns["count"].to_numpy()

    prior_rates = _add_abstain_rates(_PRIOR_RATES[:, None] * vote_mask)
    prior_strength = _PRESUMED_DOCUMENTS + _PRESUMED_SHARE * counts.sum()
    model = LabelModel(rules, np.full(2, 0.5), prior_rates)
    for _ in range(_MOST_STEPS):
        prior, weights = model.log_odds()
        n_good = counts / (
            1 + np.exp(-prior - np.take_along_axis(weights, votes, axis=1).sum(axis=0))
        )
        vote_counts = [
            [np.bincount(rule_votes, n_docs, 3) for rule_votes in votes]
            for n_docs in (n_good, counts - n_good)
        ]
        class_sizes = (
            np.array([n_good.sum(), counts.sum() - n_good.sum()]) + prior_strength
        )
        rates = (vote_counts + prior_strength * prior_rates) / class_sizes[
            :, None, None
        ]
        delta = np.abs(rates - model.rates).max()
        model = LabelModel(rules, class_sizes / class_sizes.sum(), rates)
        if delta < _TOLERANCE:
            break
    return model


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    reject_condition: str = REJECT_CONDITION,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, signals, ``objections``, ``probability``, ``unfit`` and ``kept``.

    ``objections`` lists the rules that voted against the row, and ``unfit`` flags rows that match the SQL expression
    ``reject_condition``, which by default includes null and empty texts. A row is kept if it is not ``unfit`` and its
    probability of being good is at least ``threshold``. Null ids and duplicate rows are evaluated normally, and empty
    input gives an empty result. Each text is processed by a single task, using about twenty times its size in memory.
    """
    signals = materialize(compute_text_signals(select_texts(documents, text_hash())))
    scored = signals.withColumns(
        {
            "objections": array_compact(
                array(*(when(rule.vote() == _AGAINST, rule.name) for rule in rules))
            ),
            "probability": fit_label_model(signals, rules).probability(),
            "unfit": expr(reject_condition).eqNullSafe(True),
        }
    )
    return scored.withColumn("kept", ~col("unfit") & (col("probability") >= threshold))


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    reject_condition: str = REJECT_CONDITION,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""

    def find_rejected_keys() -> DataFrame:
        scored = evaluate_quality(documents, rules, threshold, reject_condition)
        return scored.filter("not kept").select("doc_id", "text_hash").distinct()

    return drop_rejected(
        documents, materialize_result(documents.sparkSession, find_rejected_keys)
    )
