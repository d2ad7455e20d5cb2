"""Tests for the toxicity and quality classifiers on held-out documents. All toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from repoweave.llm import toxicity
from repoweave.llm.quality_model import fit_quality_model, score_quality
from repoweave.llm.rule_ensemble import fit_rule_ensemble
from repoweave.llm.toxicity import ToxicityModel, fit_toxicity_model, hash_ngrams
from repoweave.llm.training import fit_logistic, sample_labelled_texts, sigmoid
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
    check_and_collect_by_id,
)


def collect_scores(scored_df):
    return np.array(
        [row.score for row in sorted(scored_df.select("doc_id", "score").collect())]
    )


def toxicity_scorer(docs, labels):
    return fit_toxicity_model(docs, labels).score


def quality_scorer(docs, labels):
    model = fit_quality_model(docs, labels)
    return lambda df: score_quality(df, model)


def test_solver_converges_to_lasso_optimum():
    rng = np.random.default_rng(0)
    features = (rng.random((500, 12)) < 0.4).astype(float)
    labels = (
        rng.random(500) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    ).astype(float)
    weights, intercept = fit_logistic(
        features.__matmul__, features.T.__matmul__, labels, lasso=12
    )
    gradient = (features - features.mean(axis=0)).T @ (
        sigmoid(features @ weights + intercept) - labels
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-12, 12], abs=0.01)
        and np.abs(gradient[2:]).max() < 12
    )


def test_sample_respects_limit_and_has_one_row_per_valid_label(spark):
    docs = documents(spark, ["a", None, "c", "d", "e"])
    labels = make_labels_df(spark, [1, 0, None, 7, 1]).union(
        make_labels_df(spark, [1, None, None, None, 0])
    )
    assert_rows_equal(
        sample_labelled_texts(docs.union(docs), labels, 10),
        [(0, "a", 1.0), (1, "", 0.0)],
    )
    assert sample_labelled_texts(docs, labels, 1).count() == 1


def test_detects_toxic_terms_in_held_out_texts_regardless_of_case_and_position(spark):
    rng = random.Random(9)
    toxic_terms = ["grobnik", "zlurp", "fwaddle"]
    labels = [int(rng.random() < 0.2) for _ in range(500)]
    texts = [
        " ".join(
            [
                generate_text(rng, 30),
                *rng.choices(toxic_terms, k=2 * label),
                generate_text(rng, 30),
            ]
        )
        for label in labels
    ]
    docs = documents(spark, texts)
    scorer = toxicity_scorer(docs, make_labels_df(spark, labels[:350]))
    assert ((collect_scores(scorer(docs)) >= 0.5) == labels)[350:].mean() >= 0.98
    variant_docs = documents(
        spark, ["You GROBNIKS, Zlurp!", f"{LONG_TEXT} zlurp fwaddle", LONG_TEXT]
    )
    assert (collect_scores(scorer(variant_docs)) >= 0.5).tolist() == [True, True, False]
    assert all(
        0 < row.score < 0.5
        for row in check_and_collect_by_id(
            scorer(make_edge_case_documents(spark))
        ).values()
    )


def test_detects_rare_toxic_terms_among_many_frequent_ones(spark):
    # The toxic terms are synthetic strings of random letters. Rare and frequent terms share no n-grams.
    rng = random.Random(11)
    frequent_terms = ["".join(rng.choices("cdfghj", k=9)) for _ in range(200)]
    rare_terms = ["".join(rng.choices("qvwxyz", k=9)) for _ in range(20)]
    toxic_phrases = [
        " ".join(rng.sample(frequent_terms, 15)) for _ in range(600)
    ] + rare_terms * 15
    texts = [f"{generate_text(rng, 20)} {phrase}" for phrase in toxic_phrases] + [
        generate_text(rng, 20) for _ in range(2000)
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, [1] * len(toxic_phrases) + [0] * 2000),
    )
    held_out_texts = [f"{generate_text(rng, 20)} {term}" for term in rare_terms] + [
        generate_text(rng, 20) for _ in range(20)
    ]
    assert (
        collect_scores(model.score(documents(spark, held_out_texts))) >= 0.5
    ).tolist() == [True] * 20 + [False] * 20


def test_model_supports_ngram_indices_beyond_uint16(spark):
    ngram_hash = next(hash_ngrams(pa.array(["abc"])))[1]
    buckets = np.arange(ngram_hash - 70_000, ngram_hash + 1, dtype=np.uint32)
    model = ToxicityModel(
        buckets,
        ratios=np.ones(len(buckets)),
        weights=1.0 * (buckets == ngram_hash),
        intercept=0.0,
    )
    assert collect_scores(model.score(documents(spark, ["abc"]))) == pytest.approx(
        [sigmoid(1.0)]
    )


def test_collected_and_distributed_fits_match(spark, monkeypatch):
    rng, labels = random.Random(12), [0, 0, 1] * 30
    docs = documents(
        spark,
        [
            generate_text(rng, 20) + " grobnik" * label * rng.randint(1, 3)
            for label in labels
        ],
    )

    def fake_fit_logistic(matvec, rmatvec, labels, **kwargs):
        """Exercise both matrix-vector products, which are the solver's only access to the counts."""
        return rmatvec(np.arange(len(labels)) * matvec(rmatvec(labels))), 0.0

    monkeypatch.setattr(toxicity, "fit_logistic", fake_fit_logistic)
    collected_model = fit_toxicity_model(docs, make_labels_df(spark, labels))
    monkeypatch.setattr(toxicity, "_COLLECTED_ENTRIES", 0)
    distributed_model = fit_toxicity_model(docs, make_labels_df(spark, labels))
    assert collected_model.weights.any() and distributed_model.weights == pytest.approx(
        collected_model.weights, rel=1e-12
    )


def test_margin_grows_logarithmically_with_ngram_count(spark):
    buckets = next(hash_ngrams(pa.array(["abc"])))[1:2]
    model = ToxicityModel(
        buckets, ratios=np.array([0.5]), weights=np.array([0.2]), intercept=0.0
    )
    docs = documents(spark, ["abc " * (2**power - 1) for power in range(17)])
    assert collect_scores(model.score(docs)) == pytest.approx(
        sigmoid(0.1 * np.arange(17))
    )


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(10)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: f"{text.split()[0]} " * 40,
    ]
    labels = [int(rng.random() < 0.7) for _ in range(500)]
    texts = [
        (str if label else rng.choice(corruptions))(
            generate_text(rng, rng.randint(30, 90))
        )
        for label in labels
    ]
    docs = documents(spark, texts)
    scorer = quality_scorer(docs, make_labels_df(spark, labels[:350]))
    assert ((collect_scores(scorer(docs)) >= 0.5) == labels)[350:].mean() >= 0.98
    rows = check_and_collect_by_id(scorer(make_edge_case_documents(spark)))
    assert (
        all(0 < row.score < 1 for row in rows.values())
        and rows[0].score == rows[1].score
    )


def test_rule_ensemble_learns_conjunction_and_spark_matches_numpy(spark, capsys):
    x, y, noise = np.random.default_rng(1).random((3, 2000))
    statistics = {"x": x, "y": y, "noise": noise}
    labels = ((x > 0.5) & (y <= 0.4)).astype(float)
    model = fit_rule_ensemble(statistics, labels)
    assert len(model.weights) <= 15 and {
        condition.statistic for condition in next(iter(model.weights))
    } == {"x", "y"}

    terms = [
        weight * np.all([c.holds(statistics) for c in rule], axis=0)
        for rule, weight in model.weights.items()
    ]
    features_df = spark.createDataFrame(
        np.column_stack([x, y, noise]), list(statistics)
    )
    scored_df = features_df.select(model.probability(struct(*statistics)))
    probabilities = np.array(scored_df.collect())[:, 0]
    assert (
        probabilities == pytest.approx(sigmoid(model.intercept + sum(terms)))
        and ((probabilities >= 0.5) == labels).mean() > 0.995
    )
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out and " if " in str(model)


@pytest.mark.parametrize("fit", [toxicity_scorer, quality_scorer])
def test_handles_no_labels_single_class_and_empty_input(spark, fit):
    docs = documents(spark, ["some words", None])
    empty_docs = documents(spark, [])
    untrained_scorer = fit(empty_docs, make_labels_df(spark, []))
    assert (
        collect_scores(untrained_scorer(docs)).tolist() == [0.5, 0.5]
        and untrained_scorer(empty_docs).collect() == []
    )
    assert (
        collect_scores(
            fit(make_edge_case_documents(spark), make_labels_df(spark, [0] * 7))(docs)
        ).max()
        < 0.5
    )
