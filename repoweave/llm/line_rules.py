"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much of their text.

All rules are row-level built-in expressions, so the whole operator is a single scan without a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from repoweave.llm.columns import (
    SYMBOL_PATTERN,
    count_matches,
    non_blank_lines,
    let,
    text_column,
    total,
    with_struct_fields,
    split_into_words,
)

# Phrases that identify web page boilerplate, such as cookie and legal notices.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

# Common link and button labels.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

RULES = ("navigation", "boilerplate", "punctuation")

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MENU_SEPARATOR_PATTERN = r" [|>»›•·] "
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_REPEATED_PUNCTUATION_PATTERN = r"[!?][!?]+"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for ``clean_lines``."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30
    max_symbol_percent: int = 10
    max_menu_item_words: int = 3
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_captions: tuple[str, ...] = NAVIGATION_LABELS


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics to each document.

    A line is removed by the first of these rules that it fails, and counted in ``n_<rule>_lines``:

    * navigation: a menu of short items between separators, or a standalone link label;
    * boilerplate: a short line that contains a boilerplate phrase;
    * punctuation: no sentence-ending punctuation, too many symbols, or too many runs of ``!`` and ``?``.

    Metrics on the original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by an n-gram that occurs
    more than once). ``base_failed`` flags a text that is too short or too repetitive. A document is
    ``kept`` unless that flag is set or ``lost_share``, the fraction of characters removed, is too high.

    Blank lines are preserved, so a document with no failing lines keeps its exact text. A null or empty
    text has all metrics set to 0 and is not kept. Each row is evaluated independently.
    """
    return with_struct_fields(
        docs, let(text_column(), lambda text: _build_quality_report(text, rules))
    )


def filter_clean_documents(
    docs: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Return the documents that ``clean_lines`` keeps, with their input columns and the cleaned ``text``."""
    cleaned_text = let(
        text_column(),
        lambda text: let(
            _build_quality_report(text, rules),
            lambda report: when(report.kept, report.clean_text),
        ),
    )
    return with_struct_fields(docs, struct(cleaned_text.alias("text"))).filter(
        col("text").isNotNull()
    )


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule that a line fails, or null if it is blank or passes all rules."""
    return (
        when(~line.rlike(r"\S"), lit(None))
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_has_bad_punctuation(line, rules), "punctuation")
    )


def count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by a duplicate n-gram of length ``window``. Bind ``words`` with ``let`` first.

    A cheap hash check rules out most texts, which have no duplicates. For the rest, the low bits of each n-gram
    hash are replaced by its start index, so a plain numeric sort makes equal n-grams adjacent for comparison.
    """
    num_ngrams = size(words) - window + 1

    def hash_ngrams(partial_hashes: Column, width: int = 1) -> Column:
        step = min(width, window - width)
        combined = zip_with(
            partial_hashes,
            F.slice(partial_hashes, step + 1, size(partial_hashes)),
            lambda left, right: xxhash64(left, right),
        )
        if width + step == window:
            return F.slice(combined, 1, num_ngrams)
        return let(combined, lambda hashes: hash_ngrams(hashes, width + step))

    def find_duplicate_starts(hashes: Column, mask: Column) -> Column:
        def decode_start(key: Column) -> Column:
            return key.bitwiseAND(mask).cast("int") + 1

        def is_same_ngram(key: Column, other: Column) -> Column:
            same_words = F.slice(words, decode_start(key), window) == F.slice(
                words, decode_start(other), window
            )
            return (key.bitwiseOR(mask) == other.bitwiseOR(mask)) & same_words

        def select_duplicates(keys: Column) -> Column:
            return F.filter(
                keys,
                lambda key, i: is_same_ngram(key, get(keys, i - 1))
                | is_same_ngram(key, get(keys, i + 1)),
            )

        sorted_keys = sort_array(
            transform(hashes, lambda value, i: value.bitwiseOR(mask) - mask + i)
        )
        return sort_array(transform(let(sorted_keys, select_duplicates), decode_start))

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(lit(window), start - get(starts, i - 1))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        index_mask = F.pow(2, length(F.bin(num_ngrams))).cast("long") - 1
        starts = let(index_mask, lambda mask: find_duplicate_starts(hashes, mask))
        return when(size(array_distinct(hashes)) == num_ngrams, 0).otherwise(
            let(starts, count_covered_words)
        )

    return when(num_ngrams < 2, 0).otherwise(let(hash_ngrams(words), count_from_hashes))


def _is_navigation(line: Column, rules: LineRules) -> Column:
    def is_menu(num_separators: Column) -> Column:
        num_item_words = size(split_into_words(line)) - num_separators
        return (num_separators >= 2) & (
            num_item_words <= (num_separators + 1) * rules.max_menu_item_words
        )

    is_nav_label = line.rlike(
        rf"(?iU)^\W*+{_build_alternation_pattern(rules.navigation_captions)}\W*$"
    )
    return let(count_matches(line, _MENU_SEPARATOR_PATTERN), is_menu) | is_nav_label


def _is_boilerplate(line: Column, rules: LineRules) -> Column:
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    has_phrase = let(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    return (length(line) <= rules.max_notice_chars) & has_phrase


def _has_bad_punctuation(line: Column, rules: LineRules) -> Column:
    too_many_symbols = 100 * count_matches(
        line, SYMBOL_PATTERN
    ) > rules.max_symbol_percent * length(line).cast("long")
    excessive_punctuation = let(
        count_matches(line, _REPEATED_PUNCTUATION_PATTERN),
        lambda n: (n > 0) & (3 * n >= size(split_into_words(line))),
    )
    return ~line.rlike(_SENTENCE_END_PATTERN) | too_many_symbols | excessive_punctuation


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _build_quality_report(text: Column, rules: LineRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return struct(
            line.alias("text"),
            length(line).alias("chars"),
            first_failed_rule(line, rules).alias("rule"),
        )

    base_metrics = let(
        split_into_words(text), lambda words: _compute_base_metrics(text, words, rules)
    )
    evaluated_lines = transform(split(text, "\n"), evaluate_line)
    return let(
        base_metrics,
        lambda metrics: let(
            evaluated_lines, lambda lines: _evaluate_document(metrics, lines, rules)
        ),
    )


def _compute_base_metrics(text: Column, words: Column, rules: LineRules) -> Column:
    values = (
        size(words),
        length(concat_ws("", words)),
        count_matches(text, SYMBOL_PATTERN),
        let(
            non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        count_repeated_words(words, rules.repeat_window),
    )
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(_BASE_METRICS, values))
    )


def _evaluate_document(metrics: Column, lines: Column, rules: LineRules) -> Column:
    def count_failures(rule: str) -> Column:
        return total(lines, lambda line: line.rule.eqNullSafe(rule).cast("int")).alias(
            f"n_{rule}_lines"
        )

    removed_chars = total(
        lines, lambda line: when(line.rule.isNull(), 0).otherwise(line.chars)
    )
    total_chars = greatest(total(lines.chars), lit(1))
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    return struct(
        *(metrics[name].alias(name) for name in _BASE_METRICS),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (100 * removed_chars <= rules.max_lost_percent * total_chars)
        ).alias("kept"),
        *map(count_failures, RULES),
        (removed_chars / total_chars).alias("lost_share"),
        array_join(F.filter(lines, lambda line: line.rule.isNull()).text, "\n").alias(
            "clean_text"
        ),
    )
