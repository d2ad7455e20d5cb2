"""Pipeline from raw documents to token ids: quality filtering, language ID, deduplication, source mixing, encoding.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from repoweave.llm.jaccard import drop_near_duplicates
from repoweave.llm.line_rules import filter_clean_documents
from repoweave.llm.queries import (
    build_language_model,
    read_documents,
    build_default_mixture,
    with_tokens,
)
from repoweave.sources.scratch import Trail, scratch_scope


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much content."""
    return _with_char_count(filter_clean_documents(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents it cannot classify confidently.

    If no document has a language label, the input is returned unchanged.
    """
    model = build_language_model(docs)
    return model.keep(docs) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document gets one row per epoch it is sampled in."""
    return _with_char_count(build_default_mixture(docs).as_documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row, with a checksum of the decoded text."""
    return with_tokens(docs).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("quality_rules", clean),
    ("language_id", keep_known_languages),
    ("jaccard_dedup", deduplicate),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each stage's output is checkpointed under ``spark.checkpoint.dir`` and replaces the previous checkpoint.
    """
    docs = read_documents(spark, sf_dir)
    checkpoints = Trail(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoints.save(stage(spark, docs, sf_dir)).rows
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
