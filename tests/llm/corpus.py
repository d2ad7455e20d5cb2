"""Small test corpora for the text operators. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{word}" for word in range(40)) + "." for line in range(1500)
)

# Null, empty, whitespace-only, non-alphabetic, short, unusual whitespace and scripts, and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "12 345 !!!",
    "one",
    "a\u00a0b\x1cc İΣ 😀 e\u0301 漢字\x00",
    LONG_TEXT,
]

# Names the operators use for output or intermediate columns, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "Label",
    "count",
    "id",
    "size",
    "pos",
    "col",
    "word",
    "parts",
    "kept",
    "a.b",
    "two words",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi tur sel an po ri"
) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    syllable_list = syllables.split()
    separators = [" "] * 16 + [". ", ".\n"]
    text = "".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return text.rstrip(". \n") + "."


def documents(
    spark: SparkSession, texts: list[str | None], **extra_columns: list[str | None]
) -> DataFrame:
    """Create a DataFrame of texts with a zero-based ``doc_id`` and optional extra string columns."""
    schema = ", ".join(
        ["doc_id BIGINT, text STRING", *(f"{name} STRING" for name in extra_columns)]
    )
    rows = list(zip(range(len(texts)), texts, *extra_columns.values(), strict=True))
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_labels_df(spark: SparkSession, labels: list[int | None]) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(enumerate(labels), 1), "doc_id BIGINT, label INT"
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS``, plus a duplicate of row 4 and a row with a null ID.

    Every row has null metadata and extra columns with conflicting names.
    """
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, "
    schema += ", ".join(f"`{name}` STRING" for name in CONFLICTING_COLUMN_NAMES)
    padded_rows = [
        (*row, None, None, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in rows
    ]
    return spark.createDataFrame(spark.sparkContext.parallelize(padded_rows, 2), schema)


def check_and_collect_by_id(result_df: DataFrame) -> dict:
    """Check that a row-wise operator preserved the rows and columns of ``make_edge_case_documents``.

    Return the output rows keyed by ``doc_id``.
    """
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and len(
        set(map(str.lower, result_df.columns))
    ) == len(result_df.columns)
    assert all(row["a.b"] == row["two words"] == row["col"] == "extra" for row in rows)
    original, duplicate = (row for row in rows if row.doc_id == 4)
    assert original == duplicate
    return {row.doc_id: row for row in rows}
