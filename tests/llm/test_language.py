"""Tests for language identification, using three synthetic languages."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repoweave.llm.language import fit_language_model, read_pieces
from repoweave.llm.lattice import Lattice, PieceTrie
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_by_id,
)

SYLLABLES = {
    "aa": "ba ko mi tur sel an po ri",
    "bb": "ba ko mi sch ung ö ri",
    "cc": "да ко ми тур 漢 ri",
}
PIECES = [b"a", b"b", b"ab", b"ba", b"aa", b"aba", b"abab", b"bbba"]
WORDS = [b"a", b"abab", b"bbbaaba", b"aaaaaa", b"bb"]


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rng = random.Random(11)
    languages = [*SYLLABLES] * 20
    texts = [generate_text(rng, 60, SYLLABLES[language]) for language in languages]
    docs = documents(spark, [*texts, None, "zzz"], lang=[*languages, "aa", None])
    return fit_language_model(docs, pieces, max_examples=15)


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [(n, piece) for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    totals = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        for word in WORDS
    ]
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(totals)
    )

    expected = Counter()
    for count, (word, total) in enumerate(zip(WORDS, totals), start=1):
        for segmentation in enumerate_segmentations(word):
            for piece in segmentation:
                expected[piece] += (
                    count * probabilities[segmentation, 0].prod() / total[0]
                )
    actual = lattice.expected_counts(np.log(probabilities[:, 0]), np.arange(1, 6))
    assert actual == pytest.approx([expected[piece] for piece in range(len(PIECES))])


def test_long_word_does_not_underflow():
    lattice = Lattice(pa.array([b"b" * 5000]), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.log(np.full(8, 1 / 8))) == pytest.approx(
        [5000 * math.log(1 / 8)]
    )


def test_identifies_unseen_texts_ignoring_case_and_symbols(spark, model):
    rng = random.Random(12)
    languages = [*SYLLABLES] * 30
    texts = [generate_text(rng, 12, SYLLABLES[language]) for language in languages]
    noisy_texts = [text.upper().replace(" ", "## 12 ") for text in texts]
    predictions_df = model.identify(documents(spark, texts + noisy_texts)).select(
        "doc_id", "lang_pred"
    )
    assert_rows_equal(predictions_df, enumerate(languages * 2))
    assert model.log_likelihoods(pa.array(noisy_texts)) == pytest.approx(
        model.log_likelihoods(pa.array(texts))
    )


def test_language_filter_uses_full_text_and_drops_other_languages(spark, model):
    rng = random.Random(13)
    aa_text = generate_text(rng, 3000, SYLLABLES["aa"])
    bb_text = generate_text(rng, 20_000, SYLLABLES["bb"])
    filtered_df = model.keep(
        documents(spark, [aa_text, f"{aa_text} {bb_text}", "123"]), languages=["bb"]
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])


def test_unknown_language_scores_low_and_is_filtered_out(spark, model):
    known = generate_text(random.Random(14), 60, SYLLABLES["aa"])
    greek = "καλημέρα σε όλον τον κόσμο"
    docs = documents(spark, [known, f"{known} {greek}", greek, "qzxv wjfq " * 20])
    scores = [row.score for row in sorted(model.identify(docs).collect())]
    assert min(scores[:2]) > 0.99 and max(scores[2:]) < 0.01
    assert_rows_equal(model.keep(docs).select("doc_id"), [(0,), (1,)])


def test_handles_edge_case_rows(spark, model, pieces):
    docs = make_edge_case_documents(spark)
    rows = check_and_collect_by_id(model.identify(docs))
    assert [
        (row.lang_pred, row.score) for doc_id, row in rows.items() if doc_id in range(4)
    ] == [("und", 0)] * 4
    assert all(
        rows[doc_id].lang_pred in SYLLABLES and 0 < rows[doc_id].score <= 1
        for doc_id in (4, 5, 6)
    )
    assert (
        model.keep(docs).columns == docs.columns
        and model.identify(documents(spark, [])).collect() == []
    )
    assert {
        row.lang_pred
        for row in fit_language_model(docs, pieces).identify(docs).collect()
    } == {"und"}


def test_ties_are_broken_alphabetically(spark, pieces):
    docs = documents(spark, ["same words"] * 2, lang=["yy", "xx"])
    predictions_df = fit_language_model(docs, pieces, rounds=1).identify(docs)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("xx", 0.5)] * 2)
