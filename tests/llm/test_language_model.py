import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from tests.compare import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, lower, generate_prose, split_words
from warmtrace.llm.adam import Adam
from warmtrace.llm.attention import Attention, context_windows
from warmtrace.llm.language_model import (
    ModelSize,
    encode_corpus,
    read_subwords,
    score_corpus,
    train_language_model,
)
from warmtrace.llm.unigram import unigram_scores
from warmtrace.session import default_settings

SENTENCES = [
    "the cat sat on a mat",
    "we walk to school every day",
    "rain falls from clouds",
    "she reads old books",
]


def brute_force_unigram(texts, train_texts):
    """Yield ``(n_tokens, n_known, train_tokens, score)`` for each text under a smoothed unigram model."""
    counts = Counter(
        token for text in train_texts for token in [*split_words(lower(text)), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in ([*split_words(lower(text)), None] for text in texts):
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


@given(st.lists(st.integers(1, 40), min_size=1, max_size=5), st.integers(1, 8))
def test_windows_predict_each_token_once_with_enough_context(lengths, stride):
    indexes, target_mask = context_windows(np.array(lengths), 8, stride)
    assert indexes[target_mask].tolist() == list(range(sum(lengths)))
    positions = np.concatenate([np.arange(length) for length in lengths])
    context_lengths = np.nonzero(target_mask)[1]
    assert (context_lengths <= positions).all() and (
        context_lengths >= np.minimum(positions, 8 - stride)
    ).all()


class TestNetwork:
    random = np.random.default_rng(0)
    inputs, targets = random.integers(7, size=(3, 5)), random.integers(4, size=(3, 5))
    network = Attention(
        7, 4, 6, 5, random.normal(0, 0.5, len(Attention(7, 4, 6, 5).weights))
    )

    def test_probabilities_sum_to_one_and_are_causal(self):
        total = sum(
            self.network.probabilities(self.inputs, np.full((3, 5), target))
            for target in range(4)
        )
        np.testing.assert_allclose(total, 1)
        perturbed = np.where(np.arange(5) >= 3, (self.inputs + 1) % 7, self.inputs)
        unchanged = np.equal(
            *(
                self.network.probabilities(inputs, self.targets)
                for inputs in (perturbed, self.inputs)
            )
        )
        assert unchanged[:, :3].all() and not unchanged[:, 3:].any()

    def test_gradient_matches_finite_differences(self):
        loss_mask = np.arange(15).reshape(3, 5) < 13
        weights = self.network.weights

        def loss(params):
            return -np.log(
                Attention(7, 4, 6, 5, params).probabilities(self.inputs, self.targets)
            )[loss_mask].mean()

        expected = [
            (loss(weights + step) - loss(weights - step)) / 2e-6
            for step in np.eye(len(weights)) * 1e-6
        ]
        np.testing.assert_allclose(
            self.network.gradient(self.inputs, self.targets, loss_mask),
            expected,
            atol=1e-7,
        )


def test_adam_matches_reference_update_with_per_weight_scaling():
    lr_scales = np.array([1, 0.25, 0])
    expected = np.zeros(3)
    first_moment = 0
    second_moment = 0
    optimizer = Adam(np.zeros(3), lr_scales)
    for n, gradient in enumerate(
        np.random.default_rng(0).normal(size=(30, 3)), start=1
    ):
        optimizer.step(gradient, 0.1)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        expected -= (
            0.1
            * lr_scales
            * first_moment
            / (1 - 0.9**n)
            / (np.sqrt(second_moment / (1 - 0.99**n)) + 1e-8)
        )
    np.testing.assert_allclose(optimizer.weights, expected)


@pytest.mark.parametrize("width", [7, 8])
def test_learns_target_that_depends_jointly_on_two_inputs(width):
    inputs = np.random.default_rng(0).integers(4, size=(64, 4))
    network = Attention(256, 4, width, 4)
    targets = (inputs + np.roll(inputs, 1, axis=1)) % 4
    loss_mask = np.tile(np.arange(4) > 0, (64, 1))
    optimizer = Adam(network.weights, network.step_sizes())
    for _ in range(100):
        optimizer.step(network.gradient(inputs, targets, loss_mask), 0.06)
    assert network.probabilities(inputs, targets)[loss_mask].min() > 0.9


@pytest.fixture(scope="module")
def subwords():
    return read_subwords()


@pytest.fixture(scope="module")
def model(corpus, subwords):
    rng = Random(0)
    train_df = corpus([(n, " ".join(rng.choices(SENTENCES, k=30))) for n in range(600)])
    return train_language_model(
        encode_corpus(train_df, subwords), subwords, ModelSize(batch_windows=8)
    )


def test_learns_word_order(corpus, subwords, model):
    words = " ".join(Random(1).choices(SENTENCES, k=40)).split()
    holdout_df = corpus(
        [(1, " ".join(words)), (2, " ".join(Random(2).sample(words, len(words))))]
    )
    (_, ordered_score), (_, shuffled_score) = to_sorted_tuples(
        score_corpus(encode_corpus(holdout_df, subwords), model), "doc_id", "score"
    )
    unigram_baseline = sum(math.log10(words.count(word) / len(words)) for word in words)
    assert ordered_score > 0.6 * unigram_baseline and shuffled_score < unigram_baseline
    np.testing.assert_allclose(np.bincount(model.classes, 10**model.log_shares), 1)


def test_weights_are_independent_of_partitioning_and_arrow_batch_size(
    spark, corpus, subwords
):
    encoded_df = encode_corpus(
        corpus([*EDGE_CASE_ROWS, *((n, generate_prose(n, 200)) for n in range(100))]),
        subwords,
    )
    baseline_model = train_language_model(encoded_df, subwords, group_tokens=20_000)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        repartitioned_model = train_language_model(
            encoded_df.repartition(7), subwords, group_tokens=20_000
        )
    assert baseline_model.weights.tolist() == repartitioned_model.weights.tolist()


def test_edge_case_scores_match_token_by_token_reference(corpus, subwords, model):
    encoded_df = encode_corpus(corpus(EDGE_CASE_ROWS), subwords)
    network = model.network()
    id_to_token = {rank: token for token, rank in subwords.ranks.items()}
    sequences = [np.frombuffer(row.ids, subwords.dtype) for row in encoded_df.collect()]
    assert sorted(
        b"".join(map(id_to_token.get, ids[:-1])).decode() for ids in sequences
    ) == sorted(
        "".join(f" {word}" for word in split_words(lower(text)))
        for _, text in EDGE_CASE_ROWS
    )

    def score_sequence(ids):
        inputs = model.classes[[subwords.end, *ids]]
        total = 0.0
        for i, token in enumerate(ids):
            start = max(i - 4, 0) // 12 * 12
            window = np.resize(inputs[start : i + 1], (1, 16))
            class_prob = network.probabilities(
                window, np.full((1, 16), model.classes[token])
            )[0, i - start]
            total += math.log10(class_prob) + model.log_shares[token]
        return total

    scores = to_sorted_tuples(score_corpus(encoded_df, model), "n_subwords", "score")
    expected = sorted(
        (len(ids), score_sequence(ids)) for ids in sequences if len(ids) < 1000
    )
    assert scores[: len(expected)] == [approx(row, rel=1e-4) for row in expected]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < value < 0 for _, value in scores
    )


@pytest.mark.parametrize("frequent_words", [0, 20, 100_000])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    corpus, frequent_words
):
    train_rows = [*EDGE_CASE_ROWS[:9], (20, generate_prose(20, 2000))]
    scores_df = unigram_scores(
        corpus(EDGE_CASE_ROWS), corpus(train_rows), frequent_words=frequent_words
    )
    expected = brute_force_unigram(
        [text for _, text in set(EDGE_CASE_ROWS)], [text for _, text in train_rows]
    )
    assert to_sorted_tuples(
        scores_df, "n_tokens", "n_known", "train_tokens", "score"
    ) == [approx(row) for row in sorted(expected)]


def test_empty_input(corpus, subwords):
    empty_df = corpus([])
    single_doc_df = corpus([(1, "a b")])
    untrained_model = train_language_model(encode_corpus(empty_df, subwords), subwords)
    assert (
        score_corpus(encode_corpus(empty_df, subwords), untrained_model).collect() == []
    )
    assert (
        score_corpus(encode_corpus(single_doc_df, subwords), untrained_model)
        .first()
        .score
        < 0
    )
    assert to_sorted_tuples(
        unigram_scores(single_doc_df, empty_df), "n_known", "score"
    ) == [(0, approx(0))]
    assert unigram_scores(empty_df, single_doc_df).collect() == []
