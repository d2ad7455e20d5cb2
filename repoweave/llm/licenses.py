"""Detect license notices using exact phrase matching and an exact set-similarity join against templates.

A *block* is a line plus any following lines that continue its last sentence. It matches a template if it
contains at least ``threshold`` of the template's distinct words, so reworded and rewrapped notices also
match. With ``need`` as the minimum overlap, and words sorted by ascending frequency in the corpus:

* length filter: a block with fewer than ``need`` words cannot match;
* prefix filter: a matching pair shares a word that is not among the last ``need - 1`` of either side;
* positional filter: both sides have at least ``need`` words from the first shared word onward.

Only candidate pairs that pass all filters are compared. The texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from repoweave.llm.columns import let, lower_ascii, text_column, split_into_words
from repoweave.llm.license_texts import PHRASES, TEMPLATES
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import materialize

# Every ASCII character other than a digit or a lower-case letter.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

LabelledTexts = Sequence[tuple[str, str]]


class LicenseScan(NamedTuple):
    """Template matches and per-document results of a license scan.

    ``matches`` has ``(doc_id, block, template, label, containment)``, with 0-based block and template indexes.

    ``documents`` has one row per input row: ``doc_id``; ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``, the number of phrase occurrences and their minimum and maximum start positions in words;
    the sorted arrays ``base_labels`` (from phrases) and ``labels`` (from phrases and templates); and
    ``score``, which is 1 if a phrase matches, otherwise the highest template containment, or 0 with no match.
    """

    matches: DataFrame
    documents: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.85,
) -> LicenseScan:
    """Scan all texts for ``(label, text)`` templates and phrases, ignoring ASCII case and punctuation.

    A null or empty text has no words and no labels. Rows with the same ``doc_id``, including null, share
    their template matches. Other input columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    features = materialize(
        docs.select(
            "doc_id", inline(array(_extract_match_features(vocabulary, phrases)))
        )
    )
    blocks = features.select("doc_id", posexplode("blocks").alias("block", "words"))
    matches = _containment_join(
        blocks,
        word_sets,
        _rank_words_by_rarity(blocks, vocabulary),
        Fraction(str(threshold)),
    )

    doc_matches = matches.groupBy("doc_id").agg(
        collect_set("label").alias("found"), F.max("containment").alias("best")
    )
    documents = spread_join(
        features.drop("blocks"), doc_matches, "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "sort_array(array_distinct(places.label)) AS base_labels",
        "sort_array(array_union(places.label, coalesce(found, array()))) AS labels",
        "if(size(places) > 0, 1D, coalesce(best, 0D)) AS score",
    )
    return LicenseScan(matches, documents)


def _tokenize(text: str) -> list[str]:
    words = [
        word
        for word in re.split(_WORD_SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]
    if not words:
        raise ValueError(f"{text!r} has no words to look for")
    return words


def _extract_match_features(vocabulary: list[str], phrases: LabelledTexts) -> Column:
    """Return a struct of the text's word count, phrase positions and distinct words per block.

    Words outside the template vocabulary cannot contribute to a match, so they are dropped from the blocks.
    """

    def build_features(blocks: Column, words: Column) -> Column:
        phrase_positions = [
            _find_phrase_positions(words, label, _tokenize(phrase))
            for label, phrase in phrases
        ]
        filtered_blocks = transform(
            blocks,
            lambda block: array_distinct(
                F.filter(block, lambda word: word.isin(vocabulary))
            ),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            concat(
                array().cast("array<struct<label:string,start:int>>"), *phrase_positions
            ).alias("places"),
            filtered_blocks.alias("blocks"),
        )

    tokenized_blocks = transform(
        split(text_column(), _BLOCK_END_PATTERN),
        lambda block: split_into_words(lower_ascii(block), _WORD_SEPARATOR_PATTERN),
    )
    return let(
        tokenized_blocks,
        lambda blocks: let(
            flatten(blocks), lambda words: build_features(blocks, words)
        ),
    )


def _find_phrase_positions(words: Column, label: str, phrase: list[str]) -> Column:
    starts = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda i: (words[i] == phrase[0])
        & (F.slice(words, i + 1, len(phrase)) == lit(phrase)),
    )
    positions = transform(
        starts, lambda start: struct(lit(label).alias("label"), start.alias("start"))
    )
    return when(array_contains(words, phrase[0]), positions).otherwise(array())


def _rank_words_by_rarity(blocks: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank template words by ascending block frequency. Collects at most one row per word to the driver."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word, 0))
        )
    }


def _containment_join(
    blocks: DataFrame,
    word_sets: list[tuple[str, set[str]]],
    ranks: dict[str, int],
    threshold: Fraction,
) -> DataFrame:
    """Return the block-template pairs whose containment is at least ``threshold``.

    The prefix index is broadcast because its size depends only on the templates, not on the corpus.
    """
    min_overlaps = [math.ceil(threshold * len(words)) for _, words in word_sets]
    template_rows = [
        (template_id, label, sorted(ranks[word] for word in words), min_overlap)
        for template_id, ((label, words), min_overlap) in enumerate(
            zip(word_sets, min_overlaps)
        )
    ]
    index = blocks.sparkSession.createDataFrame(
        template_rows, "template INT, label STRING, wanted ARRAY<INT>, need INT"
    )
    index = index.coalesce(1).withColumn(
        "token", expr("explode(slice(wanted, 1, size(wanted) - need + 1))")
    )

    min_block_words = min(min_overlaps, default=1)
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values()))).cast(
        "map<string,int>"
    )
    probes = (
        blocks.filter(size("words") >= min_block_words)
        .select(
            "doc_id",
            "block",
            sort_array(transform("words", lambda word: rank_map[word])).alias("held"),
        )
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {min_block_words} + 1)) AS (position, token)",
        )
    )
    return (
        probes.join(broadcast(index), "token")
        .filter("size(held) - position >= need")
        .withColumn("shared", array_intersect("held", "wanted"))
        # Emit each pair only at its first shared word, which deduplicates pairs without a shuffle.
        .filter("size(shared) >= need AND token = array_min(shared)")
        .selectExpr(
            "doc_id",
            "block",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )
