"""Predefined jobs over a data folder containing the ``documents``, ``labels`` and ``embeddings`` tables.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, crc32, expr, sha2, size

from repoweave.llm.bpe import WordBpe, encode_and_decode
from repoweave.llm.jaccard import jaccard_components
from repoweave.llm.language import LanguageModel, fit_language_model, read_pieces
from repoweave.llm.licenses import scan_licenses
from repoweave.llm.line_rules import clean_lines
from repoweave.llm.mixing import Mixture, mix_sources
from repoweave.llm.neighbours import build_index
from repoweave.llm.pseudo_likelihood import fit_masked_model
from repoweave.llm.quality_model import fit_quality_model, score_quality
from repoweave.llm.toxicity import fit_toxicity_model
from repoweave.sources.tables import table_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th ID, excluding self-matches."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return build_index(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20, skip_own_id=True
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol, repetition and removed-line metrics, and whether it passes the filter."""
    return clean_lines(_read_texts(spark, folder)).drop("text", "clean_text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, folder)
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, _read_labels(spark, folder, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a model fitted on the whole corpus."""
    docs = _read_texts(spark, folder)
    return fit_masked_model(docs).score(docs).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in ``build_default_mixture``."""
    usage = build_default_mixture(read_documents(spark, folder)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_checksums(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    tokenized = with_tokens(_read_texts(spark, folder), tokenizer_dir)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_predictions(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a fifth of the ``lang`` labels from training."""
    docs = read_documents(spark, folder)
    held_out = _assign_fold(5) == 0
    predictions = build_language_model(docs.filter(~held_out), tokenizer_dir).identify(
        docs
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is good quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, folder)
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license phrase positions and its comma-separated phrase and template labels."""
    documents = scan_licenses(read_documents(spark, folder)).documents
    return documents.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest ID in its connected component (Jaccard >= 0.85 on 4-word shingles)."""
    return jaccard_components(_read_texts(spark, folder), width=4, threshold=0.85)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``(doc_id, text, lang, source, n_chars)``."""
    return spark.read.parquet(table_path(folder, "documents"))


def build_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Fit a language identification model using the ``lang`` column of ``docs`` as the label."""
    return fit_language_model(
        docs, read_pieces(_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with a budget of 1.5x the corpus, source weights cycling through 3, 1, 2, and at most two epochs."""
    return mix_sources(
        docs,
        lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
        budget=1.5,
        max_epochs=2,
    )


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``decoded``, ``n_tokens`` and the checksums ``ids_sha256`` and ``decoded_sha256``."""
    return encode_and_decode(
        docs, WordBpe(_vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    ).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                concat_ws(" ", col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _select_predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
