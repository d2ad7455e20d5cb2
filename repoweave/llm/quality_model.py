"""Score text quality with a sparse rule ensemble trained on text statistics.

Both the features and the fitted rules are column expressions, so scoring is a single scan with no Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_extract_all,
    size,
    struct,
)

from repoweave.llm.columns import (
    SYMBOL_PATTERN,
    count_matches,
    non_blank_lines,
    let,
    text_column,
    with_struct_fields,
    split_into_words,
)
from repoweave.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from repoweave.llm.training import sample_labelled_texts

_NON_LOWERCASE_PATTERN = r"[^a-z\s\p{Ll}\p{Lo}]+"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit on at most ``max_examples`` documents labelled good (1) or bad (0) by ``(doc_id, label)`` rows.

    Only the features are collected to the driver, not the texts. With no examples, every score is 0.5;
    with a single class, every text is assigned to that class.
    """
    examples = sample_labelled_texts(docs, labels, max_examples)
    table = (
        with_struct_fields(examples, text_statistics(col("text")))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {
        name: table[name].to_numpy()
        for name in table.column_names
        if name not in ("doc_id", "label")
    }
    return fit_rule_ensemble(features, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the text is good quality. All features are 0 for a null or empty text."""
    return with_struct_fields(
        docs,
        struct(let(text_statistics(text_column()), model.probability).alias("score")),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of doubles measuring a text's length, lexical diversity, layout and character usage."""

    def build_features(words: Column, lines: Column, non_lowercase: Column) -> Column:
        def per_word(count: Column) -> Column:
            return count / greatest(size(words), lit(1))

        features = {
            "words": size(words),
            "chars_per_word": per_word(length(text)),
            "lines_per_word": per_word(size(lines)),
            # Unlike the raw type-token ratio, the log ratio is nearly independent of text length.
            "word_variety": log1p(size(array_distinct(words))) / log(size(words) + 2),
            "stutters_per_word": per_word(
                size(F.filter(words, lambda word, i: word == get(words, i + 1)))
            ),
            "distinct_line_share": size(array_distinct(lines))
            / greatest(size(lines), lit(1)),
            "symbols_per_word": per_word(count_matches(non_lowercase, SYMBOL_PATTERN)),
            "capitals_per_word": per_word(count_matches(non_lowercase, r"\p{Lu}")),
            "digits_per_word": per_word(count_matches(non_lowercase, r"[0-9]")),
            "stops_per_word": per_word(count_matches(non_lowercase, r"[.?]")),
            "exclamations_per_word": per_word(count_matches(non_lowercase, "!")),
            "marks_per_word": per_word(length(non_lowercase)),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    # Extract the few relevant characters in one pass, so the counts above do not each rescan the full text.
    non_lowercase = array_join(
        regexp_extract_all(text, lit(_NON_LOWERCASE_PATTERN), 0), ""
    )
    parts = struct(
        split_into_words(text).alias("words"),
        non_blank_lines(text).alias("lines"),
        non_lowercase.alias("marks"),
    )
    return let(
        parts, lambda fields: build_features(fields.words, fields.lines, fields.marks)
    )
