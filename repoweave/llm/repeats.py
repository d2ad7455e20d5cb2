"""Find 64-bit values that occur in multiple rows of a large dataset in which most values are unique."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from repoweave.llm.batches import Batches, splitmix64, slice_by_size

_VALUES_PER_BUCKET = 250_000
_VALUES_PER_BATCH = 500_000


def find_duplicate_values(
    df: DataFrame,
    expected_count: float,
    preprocess: Callable[[Batches], Batches] = iter,
) -> DataFrame:
    """Return the duplicated values in ``(id, values)`` rows containing about ``expected_count`` values in total.

    The result has the same columns, but an ID's values may span several rows. Values are shuffled as arrays
    grouped by hash bucket, since one row per value would take several times the space.

    Frequent values are salted to avoid skew: two occurrences per batch go to the value's own bucket, enough
    to detect the duplicate, and the rest go together to a salted bucket. ``df`` must therefore have a
    deterministic row order, such as from a file or a sort, so that a retried task assigns the same buckets.

    ``preprocess`` converts input batches to ``(id, values)``. Running it as a separate step would require a
    second Python worker in every task.
    """
    num_buckets = max(
        math.ceil(expected_count / _VALUES_PER_BUCKET),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def assign_buckets(batches: Batches) -> Batches:
        for batch in preprocess(batches):
            for chunk in slice_by_size(
                batch["values"].value_lengths().to_numpy(), _VALUES_PER_BATCH
            ):
                yield _partition_into_buckets(batch[chunk], num_buckets)

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        ids, values = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("ids", "values")
        )
        duplicate_indices = _find_duplicate_indices(values)
        duplicate_indices = duplicate_indices[ids[duplicate_indices].argsort()]
        unique_ids, offsets = _runs(ids[duplicate_indices])
        return pa.table(
            {
                "id": unique_ids,
                "values": pa.ListArray.from_arrays(offsets, values[duplicate_indices]),
            }
        )

    bucketed_df = df.mapInArrow(
        assign_buckets, "bucket BIGINT, ids ARRAY<BIGINT>, values ARRAY<BIGINT>"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        select_duplicates, "id BIGINT, values ARRAY<BIGINT>"
    )


def _partition_into_buckets(batch: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    values = batch["values"].flatten().to_numpy()
    ids = np.repeat(batch["id"].to_numpy(), batch["values"].value_lengths().to_numpy())
    duplicate_indices = _find_duplicate_indices(values)
    run_offsets = _runs(values[duplicate_indices])[1]
    run_lengths = np.diff(run_offsets)
    needs_salt = (
        np.arange(len(duplicate_indices)) - np.repeat(run_offsets[:-1], run_lengths)
        >= 2
    ) & np.repeat(run_lengths >= 4, run_lengths)
    partition_keys = values.copy()
    partition_keys[duplicate_indices[needs_salt]] += ids[:1]
    bucket_ids = splitmix64(partition_keys.view(np.uint64)) % np.uint64(num_buckets)
    order = bucket_ids.astype(np.min_scalar_type(num_buckets)).argsort(kind="stable")
    unique_bucket_ids, offsets = _runs(bucket_ids[order].view(np.int64))
    list_columns = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (ids, values)
    )
    return pa.record_batch(
        [unique_bucket_ids, *list_columns], ["bucket", "ids", "values"]
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once, grouped by value."""
    order = values.argsort()
    sorted_values = values[order]
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return order[equals_previous[1:] | equals_previous[:-1]]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``keys``, returning the key of each run and the run offsets."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    offsets = np.flatnonzero(is_boundary)
    return keys[offsets[:-1]], offsets
