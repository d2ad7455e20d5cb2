"""Tests for line-level document cleaning."""

import random
import re
from collections import Counter

from repoweave.llm.line_rules import (
    RULES,
    LineRules,
    clean_lines,
    filter_clean_documents,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    check_and_collect_by_id,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
BODY = generate_text(random.Random(1), 120)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], [9, 9, 3, 1, 1], k=size))
        for size in range(140)
    ]
    texts += [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, f"{LONG_TEXT}\n{LONG_TEXT[:9000]}"]
    metrics_df = clean_lines(documents(spark, texts)).select("doc_id", *METRIC_COLUMNS)
    assert_rows_equal(
        metrics_df,
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_removes_only_matching_lines(spark):
    failing_lines = {
        "Home | News | Sport | About us.": (1, 0, 0),
        "  Read more...": (1, 0, 0),
        "This site uses cookies.": (0, 1, 0),
        "a caption without an end": (0, 0, 1),
        "buy### now$$$ cheap%%% stuff.": (0, 0, 1),
        "BUY!! NOW!! VERY!! CHEAP.": (0, 0, 1),
    }
    passing_lines = [
        'She said: "Stop!"',
        "",
        "It costs $5 & more. Really",
        "これは文です。",
        "Go home now.\r",
    ]
    clean_text = "\n".join([BODY, *passing_lines])
    cleaned_df = clean_lines(
        documents(spark, [f"{line}\n{clean_text}" for line in failing_lines])
    )
    cleaned_df = cleaned_df.select(
        "doc_id", *(f"n_{rule}_lines" for rule in RULES), "clean_text", "kept"
    )
    assert_rows_equal(
        cleaned_df,
        [
            (doc_id, *counts, clean_text, True)
            for doc_id, counts in enumerate(failing_lines.values())
        ],
    )


def test_rejects_document_just_above_loss_threshold(spark):
    texts = [f"{'a' * 69}.\n{'b' * removed_chars}" for removed_chars in (30, 31)]
    assert_rows_equal(
        filter_clean_documents(documents(spark, texts), LineRules(min_words=1)),
        [(0, f"{'a' * 69}.")],
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = check_and_collect_by_id(clean_lines(docs))
    assert [doc_id for doc_id, row in rows.items() if row.kept] == [6]
    assert (rows[0].n_words, rows[0].lost_share, rows[0].clean_text) == (0, 0, "")
    assert filter_clean_documents(docs).collect() == docs.filter("doc_id = 6").collect()
    assert clean_lines(documents(spark, [])).collect() == []


def test_cleaning_is_single_pass_without_python_udf_or_shuffle(spark, capsys):
    filter_clean_documents(documents(spark, [BODY])).explain()
    plan = capsys.readouterr().out
    assert plan.count("lorem ipsum") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
