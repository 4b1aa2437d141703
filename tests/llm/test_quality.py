from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col
from pytest import approx

from tests.compare import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, generate_prose, split_words
from warmtrace.llm import quality_classifier as classifier
from warmtrace.llm.quality_rules import (
    Rule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = (
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:8] for _ in range(15)),
)


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_crawl(n_rows):
    """Generate (doc_id, text) rows in which every fifth document is corrupted."""
    texts = (
        (doc_id, generate_prose(doc_id, 100 + doc_id % 50)) for doc_id in range(n_rows)
    )
    return [
        (n, CORRUPTIONS[n // 5 % 4](text.split()) if n % 5 == 0 else text)
        for n, text in texts
    ]


class TestRules:
    def test_edge_case_counts_are_exact_and_respect_document_boundaries(self, corpus):
        rows = [
            *EDGE_CASE_ROWS,
            *[(20, "x y"), (21, "z x y z"), (22, "x y z\nx y z\r\nx y z")] * 4,
        ]
        assert to_sorted_tuples(
            evaluate_quality(corpus(rows)), *COUNT_COLUMNS
        ) == sorted(brute_force_counts(text) for _, text in rows)

    def test_accuracies_are_recovered_without_labels(self, spark):
        rng = np.random.default_rng(0)
        is_good = rng.random(40_000) < 0.7
        rates = {
            "a": (0.9, 0.2),
            "b": (0.7, 0.4),
            "c": (0.02, 0.7),
            "d": (0.1, 0.5),
            "e": (0.05, 0.6),
            "f": (0.3, 0.3),
        }
        votes = {
            name: rng.random(len(is_good)) < np.where(is_good, *rate)
            for name, rate in rates.items()
        }
        rules = [
            Rule("a", good="a"),
            Rule("b", good="b", bad="not b"),
            *(Rule(name, bad=name) for name in "cdef"),
        ]
        model = fit_label_model(spark.createDataFrame(pa.table(votes)), rules)
        expected = {
            name: np.mean(is_good[vote_mask] == (name == "a"))
            for name, vote_mask in votes.items()
        }
        assert model.accuracies() == approx(
            expected | {"b": np.mean(votes["b"] == is_good)}, abs=0.03
        )
        assert (
            model.shares[0] == approx(0.7, abs=0.02)
            and np.abs(model.log_odds()[1][-1]).max() < 0.1
        )

    def test_predictions_match_bayes_rule_for_each_row(self, corpus):
        scored_df = evaluate_quality(corpus([*make_crawl(100), *EDGE_CASE_ROWS]))
        model = fit_label_model(scored_df)
        for row in scored_df.select(
            "*", array(*(rule.vote() for rule in model.rules)).alias("votes")
        ).collect():
            p_good, p_bad = model.shares * model.rates[
                :, range(len(row.votes)), row.votes
            ].prod(axis=1)
            assert row.probability == approx(
                p_good / (p_good + p_bad)
            ) and row.kept == (p_good >= p_bad and not row.unfit)

    @pytest.mark.parametrize(
        "rules", [[], [Rule("mute")], [Rule(str(n), bad="true") for n in range(21)]]
    )
    def test_rejects_invalid_rule_sets(self, spark, rules):
        with pytest.raises(ValueError, match="condition"):
            fit_label_model(spark.range(1), rules)

    def test_drops_corrupted_documents_but_keeps_good_ones_with_one_negative_vote(
        self, corpus
    ):
        without_sentences = (1001, generate_prose(1001, 200).replace(".", ""))
        other_language = (
            1002,
            " ".join(f"q{word}" for word in generate_prose(1002, 200).split()),
        )
        docs_df = corpus([*make_crawl(200), without_sentences, other_language])
        rows_by_id = {row.doc_id: row for row in evaluate_quality(docs_df).collect()}
        assert all(row.kept == (doc_id % 5 != 0) for doc_id, row in rows_by_id.items())
        assert (rows_by_id[1001].objections, rows_by_id[1002].objections) == (
            ["sentences"],
            ["stop_words"],
        )

    def test_clean_corpus_is_unchanged(self, corpus):
        clean_df = corpus([row for row in make_crawl(300) if row[0] % 5])
        assert to_sorted_tuples(drop_low_quality(clean_df)) == to_sorted_tuples(
            clean_df
        )

    def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(self, corpus):
        filtered_df = drop_low_quality(corpus([*EDGE_CASE_ROWS, (7, "too short")]))
        assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
            corpus([row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50])
        )

    def test_handles_empty_table(self, corpus):
        assert drop_low_quality(corpus([])).collect() == []


@pytest.fixture(scope="module")
def features(corpus):
    return classifier.compute_quality_features(corpus(make_crawl(1500)))


def collect_terms(features):
    return np.array(features.select(*classifier._spline_terms()).collect())


def brute_force_risk(weights, positive, unlabeled, prior):
    def sigmoid_loss(rows, label):
        return np.mean(1 / (1 + np.exp(label * rows @ weights)))

    return prior * sigmoid_loss(positive, 1) + max(
        sigmoid_loss(unlabeled, -1) - prior * sigmoid_loss(positive, -1), 0
    )


class TestClassifier:
    def test_learns_prior_and_negative_class_from_positive_labels_only(self, features):
        train_df = features.filter("doc_id < 1200")
        test_df = features.filter("doc_id >= 1200")
        model = classifier.fit_quality_classifier(
            train_df.filter("doc_id % 5 in (1, 2)"), train_df, sample_rows=400
        )
        assert model.prior == approx(0.8, abs=0.05)
        assert to_sorted_tuples(test_df.select("doc_id", model.score() > 0.5)) == [
            (n, n % 5 != 0) for n in range(1200, 1500)
        ]

    def test_fit_is_independent_of_partitioning(self, features):
        baseline_model, repartitioned_model = (
            classifier.fit_quality_classifier(
                df.filter("doc_id % 5 = 1"), df, sample_rows=100
            )
            for df in (features, features.repartition(3))
        )
        assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()

    def test_risk_is_unbiased_and_negative_term_is_clipped_at_zero(self):
        positive = np.full((80, 1), 2.0)
        negative = np.full((20, 1), -1.0)
        weights = np.ones(1)
        positive_loss = 1 / (1 + np.exp(2))
        negative_loss = 1 / (1 + np.exp(1))
        positive_mean, unlabeled_mean = (
            classifier.mean_score(rows, weights)
            for rows in (positive, np.vstack([positive, negative]))
        )
        assert classifier.non_negative_risk(positive_mean, unlabeled_mean, 0.8)[
            0
        ] == approx(0.8 * positive_loss + 0.2 * negative_loss)
        risk, gradient = classifier.non_negative_risk(
            positive_mean, unlabeled_mean, 0.99
        )
        assert risk == approx(0.99 * positive_loss) and gradient[0] > 0

    def test_risk_and_gradient_use_all_unlabeled_rows(self, features):
        positive_df = features.filter("doc_id % 5 = 1")
        prior = 0.3
        weights = np.random.default_rng(0).normal(size=49)
        positive = collect_terms(positive_df)
        unlabeled = collect_terms(features)
        mean_scores = (
            classifier.mean_score_of_table(df, weights)
            for df in (positive_df, features)
        )
        risk, gradient = classifier.non_negative_risk(*mean_scores, prior)
        assert risk == approx(brute_force_risk(weights, positive, unlabeled, prior))
        perturbed_risks = [
            brute_force_risk(weights + step, positive, unlabeled, prior)
            for step in [0, *np.eye(49) * 1e-6]
        ]
        assert gradient == approx(
            (perturbed_risks[1:] - perturbed_risks[0]) / 1e-6, abs=1e-6
        )

    def test_full_dataset_corrects_unrepresentative_pilot_sample(self, features):
        positive_df = features.filter("doc_id % 5 = 1")
        positive = collect_terms(positive_df)
        unlabeled = collect_terms(features)
        small_pilot_model, full_pilot_model = (
            classifier.fit_quality_classifier(positive_df, features, 0.8, pilot_rows=n)
            for n in (30, 1500)
        )
        risks = [
            brute_force_risk(model.weights, positive, unlabeled, 0.8)
            for model in (small_pilot_model, full_pilot_model)
        ]
        assert risks[0] == approx(risks[1], abs=0.01)

    def test_scores_all_edge_case_rows_and_handles_empty_positive_set(self, corpus):
        edge_case_df = classifier.compute_quality_features(corpus(EDGE_CASE_ROWS))
        empty_df = classifier.compute_quality_features(corpus([]))
        scores = edge_case_df.select(
            col("n_words") > 0,
            classifier.fit_quality_classifier(empty_df, edge_case_df).score(),
        ).collect()
        assert Counter(map(tuple, scores)) == {
            (False, 0.0): 4,
            (True, 0.5): len(EDGE_CASE_ROWS) - 4,
        }
        model = classifier.fit_quality_classifier(edge_case_df, edge_case_df)
        assert all(
            0 <= score <= 1 for (score,) in edge_case_df.select(model.score()).collect()
        )
