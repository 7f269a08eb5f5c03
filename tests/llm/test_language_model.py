from random import Random

import numpy as np
import pytest

from tallyport.llm import log_bilinear
from tallyport.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tallyport.llm.log_bilinear import LogBilinear, fast_exp2
from tallyport.session import configured
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, make_edge_case_corpus, generate_text


@pytest.fixture
def network() -> LogBilinear:
    prior = 1 / np.arange(1, 61)
    model = LogBilinear(prior / prior.sum(), context=2, dimensions=4)
    model.weights = (
        np.random.default_rng(0).normal(0, 0.7, model.weights.shape).astype(np.float32)
    )
    return model


def generate_markov_text(seed: int) -> str:
    """Generate text from a 40-word Markov chain in which each word has two possible successors."""
    random, state, words = Random(seed), seed % 40, []
    for _ in range(150):
        state = (7 * state + random.randrange(2)) % 40
        words.append(f"w{state}")
    return " ".join(words)


@pytest.mark.parametrize("history", [(0, 59), (60, 60), (7, 7)])
def test_probabilities_sum_to_one_for_any_history(network, history):
    log_probs = network.log_probabilities(np.tile(history, (60, 1)), np.arange(60))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_probabilities_sum_to_one_with_large_weights(network):
    network.weights *= 8
    log_probs = network.log_probabilities(np.tile((0, 59), (60, 1)), np.arange(60))
    assert log_probs.min() < -200 and np.exp(log_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_fast_exp2_relative_error_is_within_tolerance():
    exponents = np.linspace(-125, 125, 200_001, dtype=np.float32)
    np.testing.assert_allclose(
        fast_exp2(exponents.copy()), 2 ** exponents.astype(float), 4e-6
    )


@pytest.mark.parametrize("scale", [1, 8])
def test_probabilities_are_independent_of_cpu_features_and_batch_size(
    network, monkeypatch, scale
):
    network.weights *= scale
    symbols = np.random.default_rng(2).choice(60, 30_000, p=network.prior)
    histories = network.histories(symbols, np.array([0, len(symbols)]))
    unbatched = [
        network.log_probabilities(histories[[i]], symbols[[i]])[0]
        for i in range(-99, 0)
    ]
    for has_vector_exp2 in (False, True):
        monkeypatch.setattr(log_bilinear, "_HAS_VECTOR_EXP2", has_vector_exp2)
        batched = network.log_probabilities(histories, symbols)[-99:]
        assert batched == pytest.approx(unbatched, rel=1e-4, abs=1e-4)


def test_histories_do_not_cross_document_boundaries(network):
    histories = network.histories(np.arange(4), np.array([0, 3, 4]))
    assert histories.tolist() == [[60, 60], [0, 60], [1, 0], [60, 60]]


def test_strips_contain_each_token_once_and_noise_samples_follow_prior(network):
    random = np.random.default_rng(0)
    symbols = random.choice(60, 50_000, p=network.prior)
    strips = network.strips(symbols, np.array([0, 1, 777, 50_000]))
    targets = strips[:, 2:].ravel()
    assert targets[targets != network.start].tolist() == symbols.tolist()
    for _, candidates in network.contrasts(strips, 1, random):
        target_freqs, noise_freqs = (
            np.bincount(column) / len(column) for column in candidates.T
        )
        assert noise_freqs == pytest.approx(target_freqs, abs=0.015)


def test_training_step_follows_gradient_of_noise_contrastive_likelihood(network):
    random = np.random.default_rng(1)
    strips = network.strips(random.integers(60, size=40), np.array([0, 9, 40]))
    contrasts = network.contrasts(strips, 3, random)
    histories = np.stack([strips.T[1:-1].ravel(), strips.T[:-2].ravel()], axis=1)

    def log_likelihood(weights: np.ndarray) -> float:
        predicted = weights[-69:-8][histories].reshape(-1, 8) @ weights[-8:]
        predicted[:, -1] = 1
        logits = [
            (weights[first_row + candidates] * predicted[tokens, None]).sum(axis=2)
            for first_row, (tokens, candidates) in zip((60, 0), contrasts)
        ]
        return -np.logaddexp(0, (np.vstack(logits) - np.log(3)) * [-1, 1, 1, 1]).sum()

    initial_weights = network.weights.copy()
    perturbation = random.normal(0, 1e-6, network.weights.shape)
    finite_difference = log_likelihood(initial_weights + perturbation) - log_likelihood(
        initial_weights - perturbation
    )
    # With squared-gradient accumulators this large, every effective step size is 1.
    network.learn(
        strips, *contrasts, np.full(len(initial_weights), 1e12, np.float32), rate=1e6
    )
    assert (
        (network.weights - initial_weights) * 2 * perturbation
    ).sum() == pytest.approx(finite_difference, 1e-3)


def test_scores_match_reference_two_level_softmax(spark):
    texts = [f"{generate_markov_text(seed)} rare{seed % 40}" for seed in range(60)]
    model = train_language_model(make_corpus(spark, texts))
    net = model.network
    text = f"{generate_markov_text(99)} rare1 unseen W3"
    weights = net.weights.astype(float)
    vocabulary = model.frequent["token"].to_pylist()
    counts = dict(model.counts.collect())
    history = [net.start] * net.context
    expected = 0
    for token in [*brute_force.words(text, lower=True), ""]:
        symbol = vocabulary.index(token) + 1 if token in vocabulary else 0
        predicted = weights[net._inputs][history].ravel() @ weights[net._mixing]
        odds = np.exp(weights @ np.append(predicted[:-1], 1))
        class_scores = net._class_prior * odds[net._classes]
        class_id = net._class_of[symbol]
        symbol_scores = net.prior * odds[: net.start] * (net._class_of == class_id)
        token_share = (counts.get(token, 0) + 0.5) / model.mass / net.prior[symbol]
        expected += np.log10(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / symbol_scores.sum()
            * token_share
        )
        history = [symbol, *history[:-1]]
    (score,) = values(score_documents(make_corpus(spark, [text]), model), "score")
    assert score == pytest.approx(expected, rel=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    model = train_language_model(
        make_corpus(spark, [generate_markov_text(seed) for seed in range(300)])
    )
    held_out = generate_markov_text(1000)
    shuffled = " ".join(Random(0).sample(held_out.split(), 150))
    held_out_row, shuffled_row = sorted(
        score_documents(make_corpus(spark, [held_out, shuffled]), model).collect()
    )
    assert held_out_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < held_out_row.base_score < held_out_row.score
    assert held_out_row.perplexity < 10


def test_token_counts_are_exact_whether_broadcast_or_joined(spark):
    documents, texts = make_edge_case_corpus(spark)
    training_texts = [*texts.values()][:6] + [
        generate_text(seed, 400) for seed in range(5)
    ]
    config = TrainingConfig(max_symbols=10, max_broadcast=25, max_token_bytes=6)
    model = train_language_model(make_corpus(spark, training_texts), config)
    assert len(model.frequent) == 25
    assert model.tokens == sum(
        len(brute_force.words(text)) + 1 for text in training_texts
    )
    expected = brute_force.unigram_scores(training_texts, texts)
    rows = sorted(score_documents(documents, model).collect())
    assert [row.doc_id for row in rows] == [*texts, 100]
    assert all(
        row[1:4] == pytest.approx(expected[row.doc_id]) and row.score < 0
        for row in rows
    )


def test_weights_are_independent_of_tasks_per_sum(spark):
    documents = (
        make_corpus(spark, [generate_markov_text(seed) for seed in range(60)])
        .repartition(4)
        .checkpoint()
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        per_task_weights, default_weights, untrained_weights = (
            train_language_model(documents, TrainingConfig(**overrides)).network.weights
            for overrides in (
                {"rounds": 1, "tasks_per_sum": 1},
                {"rounds": 1},
                {"rounds": 0},
            )
        )
    assert per_task_weights == pytest.approx(default_weights, abs=1e-5)
    assert np.abs(per_task_weights - untrained_weights).max() > 0.01


def test_handles_empty_input(spark):
    model = train_language_model(make_corpus(spark, []))
    assert score_documents(make_corpus(spark, []), model).isEmpty()
    assert values(
        score_documents(make_corpus(spark, ["a b"]), model), "n_known", "score"
    ) == [(0, 0)]
