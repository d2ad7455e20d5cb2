"""Score documents by pseudo-log-likelihood, predicting each word from its left and right context.

The most frequent words in the corpus each get their own token. Any other word is predicted in two steps:
the network predicts a rare-word token identified by the word's last byte, and the *lexicon* gives the word's
probability within that token. The lexicon is a table of all words that occur more than once, so it grows with
the corpus. Absolute discounting subtracts one from each word's count and redistributes that mass over all
possible spellings, so gibberish scores low instead of mapping to a single unknown token.

Training makes one pass over the corpus, with the documents split into a few rounds. In each round, every
task trains a local replica of the network on its documents, and the replicas' parameters are averaged.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from repoweave.llm.batches import (
    SLICE_BYTES,
    Batches,
    TokenizedWords,
    tokenize_words,
    flatten_text_bytes,
    sizes_to_offsets,
    segment_sums,
    dictionary_encode_words,
    sum_vectors,
    split_text_batches,
    with_text_batch_columns,
    word_counts,
)
from repoweave.llm.columns import temp_column_name, text_column
from repoweave.llm.exponentials import rough_exp_in_place
from repoweave.llm.masked_network import MaskedNetwork, NetworkShape
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import materialize

# Number of tokens reserved for rare words, one for each possible last byte.
_RARE_TOKENS = 256
_BATCH_WORDS = 2048
_SCORING_BATCH_SIZE = 4096

# Longer words are never sent to tasks, which bounds the size of the cached lexicon in bytes.
_MAX_CACHED_WORD_LENGTH = 64

# Start of each training round, as a percentage of the documents. A short first round warm-starts all replicas.
_ROUND_STARTS = (0, 10, 40)


class _EncodedTexts(NamedTuple):
    """The token stream with padding between texts, each word's position in it, and each distinct word's rank or -1."""

    stream: np.ndarray
    positions: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class WordPredictor:
    """The part of the model that is replicated to every task.

    ``words`` and ``counts`` cache the top lexicon entries, most frequent first. ``rare_totals`` and ``rare_kinds``
    are the total and distinct word counts per rare token. ``byte_log_probs`` is a byte-level spelling model whose
    last entry is end-of-word. ``tokens`` holds the token ID of each last byte, then of each of the top ``words``.
    """

    words: pa.Array
    counts: np.ndarray
    rare_totals: np.ndarray
    rare_kinds: np.ndarray
    byte_log_probs: np.ndarray
    tokens: np.ndarray
    shape: NetworkShape
    parameters: np.ndarray

    def log_probs(self, texts: pa.Array) -> dict:
        """Return each text's ``n_tokens``, ``log_prob`` and uncached (``unlisted``) words, which are scored as unseen."""
        network = MaskedNetwork(self.shape, self.parameters)
        words = dictionary_encode_words(texts)
        encoded = self._encode(words)
        word_log_probs = self._within_token(words.distinct, encoded.ranks)[words.codes]
        for start in range(0, len(word_log_probs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            word_log_probs[batch] += network.log_probs(
                encoded.stream, encoded.positions[batch]
            )
        is_uncached = (encoded.ranks < 0)[words.codes]
        uncached_words = words.distinct.take(words.codes[is_uncached])
        return {
            "n_tokens": np.diff(words.offsets),
            "log_prob": segment_sums(word_log_probs, words.offsets),
            "unlisted": pa.ListArray.from_arrays(
                sizes_to_offsets(is_uncached)[words.offsets], uncached_words
            ),
        }

    def log_spare_counts(self, words: pa.Array) -> np.ndarray:
        """Return each word's log pseudo-count: its share, by spelling, of its rare token's discounted mass."""
        data, offsets = flatten_text_bytes(words)
        last_bytes = data[offsets[1:] - 1]
        prefix_log_probs = (
            segment_sums(self.byte_log_probs[data], offsets)
            - self.byte_log_probs[last_bytes]
        )
        return (
            prefix_log_probs
            + self.byte_log_probs[-1]
            + np.log1p(self.rare_kinds)[last_bytes]
        )

    def trained_on(
        self, texts: DataFrame, learning_rate: float, seed: int
    ) -> "WordPredictor":
        """Return the predictor after one round of Adagrad on ``texts``, averaging replicas weighted by word count."""

        def train_partition(batches: Batches) -> np.ndarray:
            network = MaskedNetwork(self.shape, self.parameters)
            rng = np.random.default_rng(seed)
            sum_squared_grads = np.full_like(network.parameters, 10)
            buffer = np.empty_like(network.parameters)
            num_words = 0
            for batch in split_text_batches(batches):
                encoded = self._encode(tokenize_words(batch["text"]))
                positions = rng.permutation(encoded.positions)
                num_words += len(positions)
                for start in range(0, len(positions), _BATCH_WORDS):
                    # Mini-batch sampling noise is far larger than the error of the approximate exponential.
                    batch_positions = positions[start : start + _BATCH_WORDS]
                    gradient = network.gradient(
                        encoded.stream, batch_positions, rough_exp_in_place
                    )
                    sum_squared_grads += np.square(gradient, out=buffer)
                    gradient /= np.sqrt(sum_squared_grads, out=buffer)
                    gradient *= learning_rate
                    network.parameters -= gradient
            return num_words * np.append(network.parameters, 1.0)

        sums = sum_vectors(texts, train_partition, self.shape.size + 1)
        return (
            replace(self, parameters=(sums[:-1] / sums[-1]).astype(np.float32))
            if sums[-1]
            else self
        )

    def _is_token(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks >= 0) & (ranks < self.shape.tokens - _RARE_TOKENS)

    def _within_token(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word given its token."""
        with np.errstate(divide="ignore"):
            log_discounted_counts = np.log(np.append(self.counts, 1)[ranks] - 1)
        rare_log_probs = (
            np.logaddexp(log_discounted_counts, self.log_spare_counts(words))
            - np.log1p(self.rare_totals)[_last_bytes(words)]
        )
        return np.where(self._is_token(ranks), 0, rare_log_probs)

    def _encode(self, words: TokenizedWords) -> _EncodedTexts:
        radius = self.shape.radius
        lengths = np.diff(words.offsets)
        ranks = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        token_ids = self.tokens[
            np.where(
                self._is_token(ranks), _RARE_TOKENS + ranks, _last_bytes(words.distinct)
            )
        ]
        positions = np.arange(len(words.codes)) + radius * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        stream = np.full(
            len(positions) + radius * (len(lengths) + 1), self.shape.tokens, np.int32
        )
        stream[positions] = token_ids[words.codes]
        return _EncodedTexts(stream, positions, ranks)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A bounded-size ``predictor`` and the full ``lexicon`` as a ``(word, count)`` DataFrame."""

    predictor: WordPredictor
    lexicon: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``log_prob`` (summed over all words) and ``pseudo_perplexity`` (lower is more typical).

        Only words missing from the predictor's cache are joined to the lexicon, so frequent words are never shuffled.
        A null or blank text has no tokens, a ``log_prob`` of 0 and a null perplexity.
        """
        checksum_col = temp_column_name()
        keyed_docs = docs.drop("n_tokens", "log_prob").withColumn(
            checksum_col, xxhash64(text_column())
        )
        join_keys = ["doc_id", checksum_col]
        schema = "n_tokens BIGINT, log_prob DOUBLE, unlisted ARRAY<STRING>"
        predictions = with_text_batch_columns(
            keyed_docs.select(*join_keys, "text"),
            self.predictor.log_probs,
            schema,
            3 * SLICE_BYTES,
        )
        predictions = materialize(predictions.drop("text"))

        uncached_words = predictions.select(
            *join_keys, explode("unlisted").alias("word")
        ).withColumn("word", xxhash64("word"))
        # Lexicon rows are just two numbers and partition evenly, so use a hash join to avoid sorting the occurrences.
        corrections = spread_join(
            uncached_words, self._gains().hint("shuffle_hash"), "word"
        ).drop("word")
        grouped_terms = (
            predictions.drop("unlisted")
            .unionByName(corrections, allowMissingColumns=True)
            .groupBy(*join_keys)
        )
        # Duplicate rows share a key and contribute identical terms, so divide by the number of copies.
        totals = grouped_terms.agg(
            expr("max(n_tokens) AS n_tokens"),
            expr("sum(log_prob) / count(n_tokens) AS log_prob"),
        )
        log_perplexity = least(-col("log_prob") / col("n_tokens"), lit(700.0))
        scored_docs = spread_join(keyed_docs, totals, join_keys).drop(checksum_col)
        return scored_docs.withColumn(
            "pseudo_perplexity", when(col("n_tokens") > 0, exp(log_perplexity))
        )

    def _gains(self) -> DataFrame:
        """Return ``(word, log_prob)``: each lexicon word's hash and its log-probability gain over being unseen."""
        log_pseudo_counts = self.predictor.log_spare_counts
        words = self.lexicon.withColumn("text", col("word"))
        scored_words = with_text_batch_columns(
            words, lambda texts: {"spare": log_pseudo_counts(texts)}, "spare DOUBLE"
        )
        return scored_words.selectExpr(
            "xxhash64(word) AS word", "ln(count - 1 + exp(spare)) - spare AS log_prob"
        )


def fit_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    learning_rate: float = 0.1,
    seed: int = 0,
    held_words: int = 250_000,
) -> MaskedLanguageModel:
    """Fit the lexicon and the network on all of ``docs``, splitting words on ASCII whitespace.

    Each task caches the words that have their own token, plus the next ``held_words`` lexicon entries. This
    setting trades task memory against join size and does not affect scores. Training is deterministic given
    the same rows and partitioning. An empty corpus yields a uniform model.
    """
    if shape.tokens <= _RARE_TOKENS:
        raise ValueError(f"the network must predict more than {_RARE_TOKENS} tokens")
    counts_df = materialize(word_counts(docs))
    num_word_tokens = shape.tokens - _RARE_TOKENS
    lexicon = counts_df.filter("count > 1")
    top_words = _most_frequent_words(
        lexicon.filter(octet_length("word") <= _MAX_CACHED_WORD_LENGTH),
        num_word_tokens + held_words,
    )

    predictor = _build_unigram_predictor(
        counts_df, top_words[:num_word_tokens], shape, seed
    )
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(100))
    for start, stop in pairwise((*_ROUND_STARTS, 100)):
        texts = docs.filter(hash_bucket.between(start, stop - 1)).select(
            text_column().alias("text")
        )
        predictor = predictor.trained_on(texts, learning_rate, seed)
    predictor = replace(
        predictor,
        words=top_words["word"].combine_chunks(),
        counts=top_words["count"].to_numpy(),
    )
    return MaskedLanguageModel(predictor, lexicon)


def _most_frequent_words(lexicon: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` rows by descending count, breaking ties by word.

    A histogram of the counts' bit lengths filters out most rows first. Otherwise every partition would
    send ``limit`` rows to the single task that computes the final result.
    """
    min_count, num_candidates = 0, 0
    for bit_length, num_words in sorted(
        lexicon.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        if num_candidates < limit:
            min_count = 1 << (bit_length - 1)
            num_candidates = num_candidates + num_words
    return (
        lexicon.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _build_unigram_predictor(
    counts_df: DataFrame, top_words: pa.Table, shape: NetworkShape, seed: int
) -> WordPredictor:
    """Build an initial predictor that ignores context and has a token for each of ``top_words``."""
    words = pa.array(top_words["word"].to_pylist(), pa.string())
    counts = top_words["count"].to_numpy()
    rare_totals = -np.bincount(_last_bytes(words), counts, _RARE_TOKENS)
    rare_distinct = -np.bincount(_last_bytes(words), minlength=_RARE_TOKENS)
    by_last_byte = counts_df.groupBy(expr("substring(binary(word), -1)")).agg(
        F.sum("count"), count("*")
    )
    for (byte,), total, distinct in by_last_byte.collect():
        rare_totals[byte] += total
        rare_distinct[byte] += distinct
    byte_counts = (
        np.append(np.bincount(flatten_text_bytes(words)[0], minlength=256), len(words))
        + 1
    )
    byte_log_probs = np.log(byte_counts / byte_counts.sum())
    token_counts = 0.1 + _pad_to_size(np.append(rare_totals, counts), shape.tokens)
    order = np.argsort(-token_counts, kind="stable")
    network = MaskedNetwork.from_counts(shape, token_counts[order], seed)
    return WordPredictor(
        words,
        counts,
        rare_totals,
        rare_distinct,
        byte_log_probs,
        order.argsort(),
        shape,
        network.parameters,
    )


def _last_bytes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(words)
    return data[offsets[1:] - 1]


def _pad_to_size(values: np.ndarray, size: int) -> np.ndarray:
    return np.pad(values, (0, size - len(values)))
