"""Helpers for running NumPy and Arrow code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from repoweave.llm.columns import text_column, with_struct_fields

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20
_VECTOR_CHUNK_SIZE = 1024
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at twice ``SLICE_BYTES``, unless the session already sets a limit.

    Spark's default allows 64 MB, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """Yield the batches, then release unused Arrow memory, which a reused worker would otherwise hold indefinitely."""
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose sizes sum to about ``limit``. Items are never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).to_numpy()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds about ``limit`` bytes of ``text``."""
    for batch in iter_and_release_memory(batches):
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(byte_lengths(batch["text"]), limit)
        )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment defined by ``offsets``. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def list_array(parts: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(part) for part in parts]), np.concatenate(parts)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text in that buffer."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8), sizes_to_offsets(
        byte_lengths(texts)
    )


class TokenizedWords(NamedTuple):
    """The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Split texts on ASCII whitespace without deduplicating words, which suits very cheap per-word operations."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = byte_lengths(tokens) > 0
    words = tokens.filter(pa.array(non_empty))
    return TokenizedWords(
        words,
        np.arange(len(words)),
        sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def dictionary_encode_words(texts: pa.Array) -> TokenizedWords:
    """Dictionary-encode the output of ``tokenize_words`` so that each distinct word is processed only once."""
    words = tokenize_words(texts)
    encoded = words.distinct.dictionary_encode()
    return TokenizedWords(encoded.dictionary, encoded.indices.to_numpy(), words.offsets)


def with_text_batch_columns(
    docs: DataFrame,
    compute_fn: Callable[[pa.Array], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute_fn`` maps about ``limit`` bytes of texts to a dict of those columns."""

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_and_release_memory(batches):
            for row_slice in slice_by_size(byte_lengths(texts), limit):
                yield pa.record_batch(compute_fn(texts[row_slice])).to_struct_array()

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, compute_columns(text_column()))


def word_counts(docs: DataFrame, *keys: str) -> DataFrame:
    """Return ``(*keys, word, count)`` over all texts. Counts are pre-aggregated in each task before the shuffle."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 2 * SLICE_BYTES):
            token_lists = pc.ascii_split_whitespace(batch["text"])
            row_indices = pc.list_parent_indices(token_lists)
            words = pa.table(
                {key: batch[key].take(row_indices) for key in keys}
                | {"word": token_lists.flatten()}
            )
            partial_counts = words.group_by(
                [*keys, "word"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from partial_counts.rename_columns(
                {"count_all": "count"}
            ).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*keys, text_column().alias("text"))
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in texts.dtypes[:-1]),
            "word STRING, count BIGINT",
        ]
    )
    return (
        texts.mapInArrow(count_words, schema)
        .filter("word != ''")
        .groupBy(*keys, "word")
        .agg(F.sum("count").alias("count"))
    )


def sum_vectors(
    df: DataFrame, vector_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_fn`` computes, one per partition.

    The vectors are split into chunks and reduced on the executors, so only their sum is collected to the driver.
    """
    schema = "start BIGINT, values ARRAY<DOUBLE>"

    def chunks_to_batches(chunks: dict[int, np.ndarray]) -> Batches:
        if chunks:
            yield pa.record_batch(
                {"start": list(chunks), "values": list_array(list(chunks.values()))}
            )

    def compute_chunks(batches: Batches) -> Batches:
        vector = vector_fn(batches).astype(np.float64)
        chunks = {
            start: vector[start : start + _VECTOR_CHUNK_SIZE]
            for start in range(0, size, _VECTOR_CHUNK_SIZE)
        }
        yield from chunks_to_batches(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0.0) + chunk.values.to_numpy()
        return sums

    chunk_sums = (
        df.mapInArrow(compute_chunks, schema)
        .repartition("start")
        .mapInArrow(lambda partition: chunks_to_batches(sum_chunks(partition)), schema)
    )
    result = np.zeros(size)
    for start, chunk in sum_chunks(chunk_sums.toArrow().to_batches()).items():
        result[start : start + len(chunk)] = chunk
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
