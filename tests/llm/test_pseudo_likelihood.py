"""Tests for the masked language model and pseudo-likelihood scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repoweave.llm.exponentials import (
    MAX_EXP_INPUT,
    exp_in_place,
    native_exp_in_place,
    rough_exp_in_place,
)
from repoweave.llm.masked_network import MaskedNetwork, NetworkShape
from repoweave.llm.pseudo_likelihood import fit_masked_model
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_by_id,
    split_words,
)

TINY_SHAPE = NetworkShape(radius=2, embedding=3, hidden=5, classes=3)


@pytest.fixture
def network():
    return MaskedNetwork(
        TINY_SHAPE, np.random.default_rng(0).normal(0, 0.5, TINY_SHAPE.size)
    )


def generate_sequential_text(rng, num_words):
    """Return a cyclic word sequence in which each word determines its neighbours."""
    start = rng.randrange(50)
    return [f"n{(start + offset) % 50}" for offset in range(num_words)]


@pytest.mark.parametrize(
    ("exp", "error"),
    [(native_exp_in_place, 1e-6), (exp_in_place, 1e-5), (rough_exp_in_place, 0.062)],
)
def test_exp_implementations_are_within_error_bounds(exp, error):
    values = np.linspace(-50, 50, 200_000, dtype=np.float32).reshape(-1, 50)
    expected = np.exp(values.astype(float).clip(-MAX_EXP_INPUT, MAX_EXP_INPUT))
    assert np.abs(exp(values) / expected - 1).max() < error


def test_scores_match_across_cpu_architectures(network, monkeypatch):
    tokens = np.random.default_rng(3).integers(0, TINY_SHAPE.tokens, 300)
    positions = np.arange(2, 298)

    def compute_scores(architecture):
        monkeypatch.setattr("platform.machine", lambda: architecture)
        return network.log_probs(tokens, positions)

    assert compute_scores("aarch64") == pytest.approx(
        compute_scores("x86_64"), abs=5e-5
    )


def test_approximate_gradient_aligns_with_exact_gradient(network):
    tokens = np.random.default_rng(2).integers(0, TINY_SHAPE.tokens, 300)
    positions = np.arange(2, 298)
    exact = network.gradient(tokens, positions)
    approx = network.gradient(tokens, positions, rough_exp_in_place)
    assert exact @ approx > 0.999 * np.linalg.norm(exact) * np.linalg.norm(approx)


def test_prediction_uses_bidirectional_context_and_masks_target_token(network):
    def predict_distribution(left, right):
        sequences = (
            np.array([1, left, token, right, 2]) for token in range(TINY_SHAPE.tokens)
        )
        return np.exp(
            [network.log_probs(tokens, np.array([2]))[0] for tokens in sequences]
        )

    assert predict_distribution(3, 4).sum() == pytest.approx(1, abs=1e-5)
    assert not np.allclose(predict_distribution(3, 4), predict_distribution(5, 4))
    assert not np.allclose(predict_distribution(3, 4), predict_distribution(3, 5))


def test_gradient_matches_finite_differences(network):
    tokens = np.random.default_rng(1).integers(0, TINY_SHAPE.tokens, 30)
    positions = np.arange(2, 28)

    def loss(delta):
        return (
            -MaskedNetwork(TINY_SHAPE, network.parameters + delta)
            .log_probs(tokens, positions)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02 for step in 0.01 * np.eye(TINY_SHAPE.size)
    ]
    assert network.gradient(tokens, positions) == pytest.approx(
        numerical_gradient, abs=5e-3
    )


def test_unseen_ordered_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark,
):
    rng = random.Random(14)
    docs = documents(
        spark, [" ".join(generate_sequential_text(rng, 300)) for _ in range(800)]
    )
    model = fit_masked_model(docs, NetworkShape(classes=20))
    words = generate_sequential_text(rng, 40)
    texts = [" ".join(words), " ".join(rng.sample(words, 40)), "qzx#kj " * 40]
    ordered, shuffled, gibberish = model.score(documents(spark, texts)).collect()
    assert (
        ordered.pseudo_perplexity < 2
        and 50 < shuffled.pseudo_perplexity < gibberish.pseudo_perplexity
    )
    local_scores = model.predictor.log_probs(pa.array(texts[1:2]))
    assert local_scores["log_prob"] == pytest.approx([shuffled.log_prob], rel=1e-5)


def test_rare_words_are_scored_by_frequency_with_in_memory_or_joined_lexicon(spark):
    rng, long_word = random.Random(15), "long" * 50
    texts = [generate_text(rng, 200) for _ in range(100)] + [
        "abx abx abx cdx cdx dcx",
        f"{long_word} {long_word}",
    ]
    docs = documents(spark, texts)
    counts = Counter(" ".join(texts).split())
    in_memory_model, join_model = (
        fit_masked_model(docs, NetworkShape(classes=17), held_words=size)
        for size in (10_000, 0)
    )
    assert dict(join_model.lexicon.collect()) == {
        word: count for word, count in counts.items() if count > 1
    }
    assert (
        len(join_model.predictor.words) == 33
        and len(in_memory_model.predictor.words) == join_model.lexicon.count() - 1
    )

    eval_docs = documents(
        spark, ["abx", "bax", "cdx", "dcx", long_word, "olng" * 50, *texts]
    )
    in_memory_scores, join_scores = (
        [row.log_prob for row in sorted(model.score(eval_docs).collect())]
        for model in (in_memory_model, join_model)
    )
    assert in_memory_scores == pytest.approx(join_scores, rel=1e-6)
    seen_thrice, unseen, seen_twice, seen_once, long_seen_twice, long_unseen = (
        join_scores[:6]
    )
    assert seen_thrice - seen_twice == pytest.approx(math.log(2), abs=1e-3)
    assert (
        seen_twice > max(seen_once, unseen) + 5 and long_seen_twice > long_unseen + 100
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    for row in check_and_collect_by_id(fit_masked_model(docs).score(docs)).values():
        assert row.n_tokens == len(split_words(row.text))
        if row.n_tokens:
            assert row.log_prob < 0 and row.pseudo_perplexity == pytest.approx(
                math.exp(-row.log_prob / row.n_tokens)
            )
        else:
            assert (row.log_prob, row.pseudo_perplexity) == (0, None)
    assert fit_masked_model(empty_df).score(empty_df).collect() == []
