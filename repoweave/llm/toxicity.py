"""Toxicity scores from a linear model on character n-grams that are scaled by naive Bayes log-count ratios.

A feature is the damped count of an n-gram, times the log of how much more often toxic texts hold it than
clean ones. Logistic regression on such features leans on naive Bayes where labels are scarce and corrects
it where they are plentiful (Wang and Manning, 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, size, zeroifnull

from repoweave.llm.batches import (
    Batches,
    list_array,
    sizes_to_offsets,
    segment_sums,
    slice_by_size,
    sum_vectors,
    split_text_batches,
    with_text_batch_columns,
)
from repoweave.llm.training import fit_logistic, sample_labelled_texts, sigmoid
from repoweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

SHORTEST, LONGEST = 3, 6
_HASH_BITS = 22

# Half the G statistic that chance exceeds for about one n-gram in two hundred.
_LEAST_EVIDENCE = 4.0

# A count is damped to log2(1 + count). In steps of this size, that fits one byte for a text of any length.
_LEVEL = 0.25
_ENTRIES_AT_ONCE = 1 << 18

# Up to this many counts, at five bytes each, are collected, which spares the solver a job for every product.
_COLLECTED_ENTRIES = 1 << 24


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hash ``buckets`` of the n-grams that matter, with their log-count ``ratios`` and ``weights``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. A null or empty text gets the intercept's."""
        effects = self.ratios * self.weights

        def scores(texts: pa.Array) -> dict:
            margins = [
                _LEVEL * (effects[held] @ levels)
                for held, levels in _extract_features(texts, self.buckets)
            ]
            return {"score": sigmoid(np.array(margins) + self.intercept)}

        return with_text_batch_columns(docs, scores, "score DOUBLE")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, ridge: float = 1.0
) -> ToxicityModel:
    """Learn from at most ``max_examples`` documents that ``(doc_id, label)`` marks toxic (1) or clean (0).

    The executors count n-grams and keep every one that tells the classes apart better than chance. If their
    counts are too many to collect, the same fit sums its gradients on the executors. Without examples every
    score is one half; with one class only, every text is put in that class.
    """
    with scratch_scope():
        examples = materialize(sample_labelled_texts(docs, labels, max_examples))
        buckets, ratios = _select_discriminative_ngrams(examples)
        rows, totals = materialize_with_metrics(
            _build_feature_rows(examples, buckets), entries=F.sum(size("held"))
        )
        if (totals["entries"] or 0) <= _COLLECTED_ENTRIES:
            table = rows.toArrow().sort_by("doc_id")
            matrix = _SparseCounts(table)
        else:
            table = rows.select("doc_id", "label").toArrow().sort_by("doc_id")
            matrix = _DistributedCounts(rows, table["doc_id"].to_numpy())
        weights, intercept = fit_logistic(
            lambda vector: matrix.times(ratios * vector),
            lambda vector: ratios * matrix.transposed_times(vector, len(buckets)),
            table["label"].to_numpy(),
            ridge=ridge,
            steps=150,
        )
    return ToxicityModel(buckets, ratios, weights, intercept)


def hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the hash buckets of all its n-grams, in lower case and with a space at either end."""
    for text in pc.utf8_lower(texts).to_pylist():
        characters = np.maximum(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes = characters * np.uint32(0x85EBCA6B)
        found = []
        for length in range(2, LONGEST + 1):
            hashes = (hashes[:-1] + characters[length - 1 :]) * np.uint32(0x9E3779B1)
            if length >= SHORTEST:
                found.append(hashes)
        yield np.concatenate(found) >> (32 - _HASH_BITS)


def _extract_features(
    texts: pa.Array, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the positions in ``buckets`` that it holds and the levels of their damped counts."""
    wanted = np.zeros(1 << _HASH_BITS, bool)
    wanted[buckets] = True
    for found in hash_ngrams(texts):
        held, counts = np.unique(found[wanted.take(found)], return_counts=True)
        yield buckets.searchsorted(held).astype(np.int32), np.rint(
            np.log2(1 + counts) / _LEVEL
        ).astype(np.int8)


def _select_discriminative_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def count(batches: Batches) -> Batches:
        holders = np.zeros((2, 1 << _HASH_BITS), np.int32)
        for batch in split_text_batches(batches):
            for found, label in zip(
                hash_ngrams(batch["text"]), batch["label"].to_pylist()
            ):
                holders[int(label), found] += 1
        seen = np.flatnonzero(holders[0] | holders[1])
        yield pa.record_batch(
            {"bucket": seen, "clean": holders[0, seen], "toxic": holders[1, seen]}
        )

    sums = {name: F.sum(name) for name in ("clean", "toxic")}
    counted = examples.mapInArrow(count, "bucket BIGINT, clean INT, toxic INT").groupBy(
        "bucket"
    )
    counts, totals = materialize_with_metrics(
        counted.agg(*(value.alias(name) for name, value in sums.items())), **sums
    )
    if not (totals["clean"] and totals["toxic"]):
        return np.zeros(0, np.uint32), np.zeros(0)
    rate = {
        name: col(name) * (sum(totals.values()) / total)
        for name, total in totals.items()
    }
    evidence = sum(
        zeroifnull(col(name) * log(rate[name] / expr("clean + toxic"))) for name in rate
    )
    telling = counts.filter(evidence > _LEAST_EVIDENCE)
    found = (
        telling.select("bucket", log((rate["toxic"] + 1) / (rate["clean"] + 1)))
        .toArrow()
        .sort_by("bucket")
    )
    return found[0].to_numpy().astype(np.uint32), found[1].to_numpy()


def _build_feature_rows(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    def describe(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            held, levels = map(
                list_array, zip(*_extract_features(batch["text"], buckets))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "held": held,
                    "levels": levels,
                }
            )

    return examples.mapInArrow(
        describe, "doc_id BIGINT, label DOUBLE, held ARRAY<INT>, levels ARRAY<TINYINT>"
    )


class _SparseCounts:
    """The damped counts of all examples, kept compact and multiplied a block of rows at a time."""

    def __init__(self, table: pa.Table):
        sizes = pc.list_value_length(table["held"]).to_numpy()
        self._blocks = [
            (
                rows,
                sizes[rows],
                *(
                    pc.list_flatten(table[name][rows]).to_numpy()
                    for name in ("held", "levels")
                ),
            )
            for rows in slice_by_size(sizes, _ENTRIES_AT_ONCE)
        ]
        self._rows = len(table)

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self._rows)
        for rows, sizes, held, levels in self._blocks:
            product[rows] = segment_sums(
                vector.take(held) * levels, sizes_to_offsets(sizes)
            )
        return _LEVEL * product

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        product = np.zeros(width)
        for rows, sizes, held, levels in self._blocks:
            product += np.bincount(held, np.repeat(vector[rows], sizes) * levels, width)
        return _LEVEL * product


class _DistributedCounts:
    """``_SparseCounts`` that stay on the executors. ``ids`` are those of all the examples, sorted."""

    def __init__(self, rows: DataFrame, ids: np.ndarray):
        self._rows, self._ids = rows, ids

    def times(self, vector: np.ndarray) -> np.ndarray:
        ids = self._ids

        def multiply(batches: Batches) -> np.ndarray:
            product = np.zeros(len(ids))
            for batch in batches:
                product[ids.searchsorted(batch["doc_id"])] = _SparseCounts(
                    pa.table(batch)
                ).times(vector)
            return product

        return sum_vectors(self._rows, multiply, len(ids))

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        ids = self._ids

        def multiply(batches: Batches) -> np.ndarray:
            product = np.zeros(width)
            for batch in batches:
                factors = vector[ids.searchsorted(batch["doc_id"])]
                product += _SparseCounts(pa.table(batch)).transposed_times(
                    factors, width
                )
            return product

        return sum_vectors(self._rows, multiply, width)
