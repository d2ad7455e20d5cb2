"""Tests that texts are passed to Python workers in size-bounded batches."""

import numpy as np

from repoweave.llm.batches import (
    SLICE_BYTES,
    byte_lengths,
    limit_arrow_batch_size,
    slice_by_size,
    with_text_batch_columns,
)


def test_slices_cover_all_items_without_splitting_any():
    assert list(slice_by_size(np.array([4, 4, 50, 0, 4]), 10)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert list(slice_by_size(np.array([]), 10)) == []


def test_large_partition_is_split_into_small_batches(spark):
    def measure_batch_bytes(texts):
        return {"bytes": np.full(len(texts), byte_lengths(texts).sum())}

    docs = (
        spark.newSession()
        .range(0, 4000, 1, 1)
        .selectExpr("repeat(string(id + 1000), 2000) AS text")
    )
    batch_sizes_df = with_text_batch_columns(
        docs, measure_batch_bytes, "bytes BIGINT", limit=2**40
    )
    row_count, max_batch_bytes = batch_sizes_df.selectExpr(
        "count(*)", "max(bytes)"
    ).first()
    assert row_count == 4000 and max_batch_bytes < 2.1 * SLICE_BYTES


def test_preserves_configured_arrow_batch_limit(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1m")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1m"
