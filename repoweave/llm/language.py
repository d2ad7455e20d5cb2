"""Language identification with one unigram model per language over a shared, pretrained vocabulary.

Each language model assigns a probability to every vocabulary piece. The likelihood of a text is the product
of its piece probabilities, summed over all segmentations with the forward algorithm. Pieces never span words,
so the likelihood factorises by word and is computed once per distinct word in a batch.
Only lowercased letters are scored, since digits and symbols carry no language signal.

Languages also compete with a *noise* model that is uniform over bytes. Without it, text in an unseen script
would be assigned with full confidence to whichever language has the highest likelihood, however low.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit
from sentencepiece import SentencePieceProcessor

from repoweave.functions.numbers import unit_hash
from repoweave.llm.batches import (
    SLICE_BYTES,
    Batches,
    byte_lengths,
    segment_sums,
    slice_by_size,
    dictionary_encode_words,
    sum_vectors,
    with_text_batch_columns,
    word_counts,
)
from repoweave.llm.columns import temp_column_name
from repoweave.llm.lattice import Lattice, PieceTrie
from repoweave.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_SMOOTHING = 0.01
_NOISE_PRIOR = 0.001
_MAX_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``, given by ``log_probs[piece, language]`` and ``log_priors``."""

    pieces: list[bytes]
    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most probable language, and ``score``, its posterior probability.

        Ties resolve to the first language, and text that fits no language scores near 0. Text that is null
        or has no letters is labelled ``und`` with score 0, as is all text if the model has no languages.
        """
        return with_text_batch_columns(
            docs, self.predict, "lang_pred STRING, score DOUBLE", 3 * SLICE_BYTES
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Keep documents classified as one of ``languages`` (default: all trained) with at least ``min_score``."""
        allowed_languages = list(self.languages if languages is None else languages)
        keep_col = temp_column_name()

        def compute_keep_mask(texts: pa.Array) -> dict:
            predictions = self.predict(texts)
            return {
                keep_col: np.isin(predictions["lang_pred"], allowed_languages)
                & (predictions["score"] >= min_score)
            }

        return (
            with_text_batch_columns(
                docs, compute_keep_mask, f"{keep_col} BOOLEAN", 3 * SLICE_BYTES
            )
            .filter(keep_col)
            .drop(keep_col)
        )

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the output columns of ``identify`` for an in-memory array of texts."""
        if not self.languages:
            return {
                "lang_pred": np.full(len(texts), UNDETERMINED),
                "score": np.zeros(len(texts)),
            }
        log_likelihoods = self._against_noise(texts)
        has_letters = log_likelihoods[:, -1] < 0
        log_joint = log_likelihoods + np.append(self.log_priors, np.log(_NOISE_PRIOR))
        unnormalized_probs = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        # A score of exactly 0 is reserved for undetermined texts, so clamp posteriors that underflow.
        posterior = np.maximum(
            unnormalized_probs[:, :-1].max(axis=1) / unnormalized_probs.sum(axis=1),
            np.finfo(float).tiny,
        )
        best_languages = np.array(self.languages)[log_joint[:, :-1].argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letters, best_languages, UNDETERMINED),
            "score": posterior * has_letters,
        }

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language, or 0 for text without letters."""
        return self._against_noise(texts)[:, :-1]

    def expected_counts(self, batches: Batches) -> np.ndarray:
        """Return expected piece counts for ``(lang, word, count)`` batches, flattened in language-major order."""
        piece_counts = np.zeros(self.log_probs.T.shape)
        for batch in batches:
            batch = pa.record_batch(
                [batch["lang"], _extract_letter_runs(batch["word"]), batch["count"]],
                batch.schema.names,
            )
            for lang_index, language in enumerate(self.languages):
                lang_batch = batch.filter(pc.equal(batch["lang"], language)).drop_null()
                for chunk in slice_by_size(
                    byte_lengths(lang_batch["word"]), _MAX_LATTICE_CELLS
                ):
                    lattice = Lattice(lang_batch["word"][chunk], self._trie)
                    counts = lang_batch["count"][chunk].to_numpy()
                    piece_counts[lang_index] += lattice.expected_counts(
                        self.log_probs[:, lang_index], counts
                    )
        return piece_counts.ravel()

    def _against_noise(self, texts: pa.Array) -> np.ndarray:
        """Return ``log_likelihoods`` with an extra final column for the noise model."""
        words = dictionary_encode_words(texts)
        normalized_words = _extract_letter_runs(words.distinct).dictionary_encode()
        sizes = byte_lengths(normalized_words.dictionary)
        word_scores = np.zeros((len(self.languages) + 1, len(sizes) + 1))
        for chunk in slice_by_size(sizes, _MAX_LATTICE_CELLS // len(self.languages)):
            word_scores[:-1, chunk] = (
                Lattice(normalized_words.dictionary[chunk], self._trie)
                .log_likelihoods(self.log_probs)
                .T
            )
        word_scores[-1, :-1] = -np.log(256) * sizes
        codes = (
            normalized_words.indices.fill_null(len(sizes))
            .to_numpy()
            .astype(np.intp)[words.codes]
        )
        return np.stack(
            [
                segment_sums(lang_scores.take(codes), words.offsets)
                for lang_scores in word_scores
            ],
            axis=1,
        )

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.pieces)


def read_pieces(path: str) -> list[bytes]:
    """Load the lowercase alphabetic pieces from a SentencePiece model, and add all single bytes.

    Word-initial pieces are prefixed with a space.
    """
    processor = SentencePieceProcessor(model_file=path)
    all_pieces = (
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(processor))
    )
    letter_pieces = {
        piece.encode()
        for piece in all_pieces
        if piece.removeprefix(" ").isalpha() and piece == piece.lower()
    }
    return sorted(letter_pieces | {bytes([byte]) for byte in range(256)})


def fit_language_model(
    docs: DataFrame, pieces: list[bytes], max_examples: int = 800, rounds: int = 3
) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` with ``rounds`` of expectation maximisation over all segmentations.

    Languages with more than ``max_examples`` documents are downsampled to approximately that many, using a
    hash of ``doc_id``. Priors are computed from all labelled documents.
    """
    labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(
        pieces,
        languages,
        np.full((len(pieces), len(doc_counts)), -np.log(len(pieces))),
        log_priors,
    )
    if not languages:
        return model
    with scratch_scope():
        sample_fractions = create_map(
            *(
                lit(value)
                for lang, count in doc_counts.items()
                for value in (lang, max_examples / count)
            )
        )
        sampled_df = labelled_df.filter(
            unit_hash("doc_id") < sample_fractions[col("lang")]
        )
        word_counts_df = materialize(
            word_counts(sampled_df, "lang").sortWithinPartitions("lang")
        )
        for _ in range(rounds):
            piece_counts = (
                sum_vectors(word_counts_df, model.expected_counts, model.log_probs.size)
                .reshape(len(doc_counts), -1)
                .T
            )
            smoothed = piece_counts + _SMOOTHING
            model = LanguageModel(
                pieces, languages, np.log(smoothed / smoothed.sum(axis=0)), log_priors
            )
    return model


def _extract_letter_runs(words: pa.Array) -> pa.Array:
    """Return each word's lowercased letter runs, each prefixed with a space, or null if it has no letters."""
    normalized = pc.ascii_trim(pc.utf8_lower(words), ".,;:!?")
    is_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    non_alpha_words = normalized.filter(is_non_alpha)
    letter_runs = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(non_alpha_words, r"[^\pL\pM]+", " ")
    )
    letter_runs = pc.if_else(
        pc.match_substring_regex(letter_runs, r"\pL"), letter_runs, None
    )
    return pc.binary_join_element_wise(
        "", pc.replace_with_mask(normalized, is_non_alpha, letter_runs), " "
    )
