"""Skew-resistant joins, rankings and running totals.

A popular repository, an active bot or a shared name can account for a third of all rows. Aggregations handle
this with map-side combining; these helpers balance the operations that have no such protection.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from repoweave.sources.pruning import BloomFilter
from repoweave.sources.scratch import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# In a many-to-many join, the approximate maximum number of right rows a left row matches in one task.
_ROWS_PER_SALT = 500
_MAX_SALTED_KEYS = 10_000
_SAMPLE_ONE_IN = 50

# Approximate number of duplicates at which collapsing a row is worth a shuffle.
_FREQUENT_ROW_THRESHOLD = 200

# Maximum stored size of the lookup data hashed by one task. The in-memory size is several times larger.
_HASH_JOIN_MAX_BYTES = 16 << 20


def spread_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that lets AQE split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if the join has its own shuffles. It silently
    skips the split when an adjacent aggregate or join shares the partitioning, as in the common case of
    joining rows to their group's total. Null-safe equality partitions on different expressions than the
    plain key, so the partitioning is not reused and the split applies. Null keys match each other.

    Two consecutive calls on the same key would share a partitioning again; join their right sides first.
    """
    keys = _as_column_list(on)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hub_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``spread_join`` to a table with few rows per key, handling skew regardless of session settings.

    A ``lookup`` within the session's broadcast threshold is broadcast, which avoids a shuffle. Otherwise the
    skewed values of the last key column are salted. They are detected by sampling that column of ``like``,
    which defaults to ``df``; the sample affects load balancing but never the result. If a partition of
    ``lookup`` fits in a task, a shuffle hash join is used so that ``df`` is neither sorted nor spilled.
    """
    keys = _as_column_list(on)
    if _fits_broadcast(lookup):
        return spread_join(df, broadcast(lookup), keys, how)
    skewed_keys = broadcast(
        materialize(_find_skewed_values(df if like is None else like, keys[-1]))
    )
    num_salts = coalesce("_slices", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(skewed_keys, keys[-1], "left").select(
            *side.columns, salt.alias("_slice")
        )

    salted = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    if _estimated_bytes(lookup) <= _HASH_JOIN_MAX_BYTES * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        replicated = replicated.hint("shuffle_hash")
    return spread_join(salted, replicated, [*keys, "_slice"], how).drop("_slice")


def build_join_prefilter(
    keys: DataFrame, how: str = "left_semi"
) -> Callable[..., DataFrame]:
    """Return a function of ``(df, *columns)`` that drops most rows not matching ``keys`` before a join's shuffle.

    Keys within the broadcast threshold are broadcast directly and joined with join type ``how``, which may be
    'inner' if they are distinct. Larger key sets are broadcast as a Bloom filter.
    """
    if _fits_broadcast(keys):
        return lambda df, *columns: spread_join(
            df, broadcast(keys.toDF(*columns)), columns, how
        )
    return BloomFilter(keys).possible


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an anti ``spread_join`` on all columns of ``keys``, shuffling only the rows that may match."""
    if _fits_broadcast(keys):
        return spread_join(df, keys, keys.columns, "left_anti")
    keys = materialize(keys)
    bloom = BloomFilter(keys)
    false_positives = spread_join(
        bloom.possible(df, *keys.columns), keys, keys.columns, "left_anti"
    )
    return bloom.impossible(df, *keys.columns).unionByName(false_positives)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides. The rows of ``right`` must be distinct.

    AQE detects skew by input size and would miss a key whose output is huge. For large keys, the right
    side is therefore salted and the left side is replicated for each salt. The number of salts per key
    affects load balancing but never the result.
    """
    keys = _as_column_list(on)
    left, right = (side.withColumn("_key", xxhash64(*keys)) for side in (left, right))
    largest_keys = broadcast(find_largest_keys(right))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(largest_keys, "_key", "left")
            .withColumn("_slice", salt)
            .drop("_key", "_slices")
        )

    num_salts = coalesce("_slices", lit(1))
    replicated = with_salt(left, explode(sequence(lit(0), num_salts - 1)))
    salted = with_salt(right, pmod(xxhash64(*right.columns), num_salts))
    return spread_join(replicated, salted, [*keys, "_slice"]).drop("_slice")


def collapse_frequent_duplicates(df: DataFrame) -> DataFrame:
    """Collapse frequent duplicates into one row with a ``count``. Other rows get a count of 1 and are not shuffled.

    Frequent rows are detected by sampling, which affects the number of output rows but never the sum of the counts.
    """
    sample_counts = df.sample(1 / _SAMPLE_ONE_IN, seed=0).groupBy(*df.columns).count()
    top_counts = sample_counts.filter(
        col("count") * _SAMPLE_ONE_IN >= _FREQUENT_ROW_THRESHOLD
    ).orderBy(desc("count"))
    frequent_rows = broadcast(
        materialize(top_counts.limit(_MAX_SALTED_KEYS).drop("count"))
    )
    collapsed = (
        df.join(frequent_rows, df.columns, "left_semi").groupBy(*df.columns).count()
    )
    return collapsed.unionByName(
        df.join(frequent_rows, df.columns, "left_anti").withColumn("count", lit(1))
    )


def with_group_totals(
    df: DataFrame, group_by: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without sending a whole group to one task as a window would."""
    aggregated = df.groupBy(*_as_column_list(group_by)).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return spread_join(df, aggregated, group_by)


def top_k(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``pos``.

    Each map task limits a group to ``k`` rows before the shuffle. Spark applies this window group limit
    only up to a threshold, so for larger ``k`` the rows are numbered across range partitions instead.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            "pos",
            row_number().over(
                Window.partitionBy(*_as_column_list(group_by)).orderBy(*order_by)
            ),
        )
        return ranked.filter(col("pos") <= k)
    ranked = with_running_totals(df, group_by, order_by, pos=lit(1))
    return ranked.filter(col("pos") <= k).withColumn("pos", col("pos").cast("int"))


def with_running_totals(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add the inclusive cumulative sum of each amount within its group. Amounts must not be null.

    The rows are range-partitioned, so a large group, or the whole table if ``group_by`` is empty, spans
    many tasks. Each partition is summed independently and offset by the total of the preceding partitions.
    Only a group that crosses a partition boundary needs an offset, so at most one row per partition is broadcast.
    """
    keys = _as_column_list(group_by)
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # This window runs over per-partition subtotals, not the input rows.
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
        .filter(col(f"_before_{next(iter(amounts))}").isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(f"_before_{name}")
        for name, amount in amounts.items()
    }
    with_offsets = spread_join(
        partitioned, broadcast(offsets), [*keys, "_range"], "left"
    )
    return with_offsets.withColumns(totals).select(*df.columns, *amounts)


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _find_skewed_values(df: DataFrame, column: str) -> DataFrame:
    """Return ``(column, _slices)`` for values with over a quarter of an average partition's rows.

    The result has fewer than four rows per shuffle partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        df.select(column).sample(1 / _SAMPLE_ONE_IN, seed=0).groupBy(column).count()
    )
    num_salts = ceil(
        4 * num_partitions * col("count") / counts.select(F.sum("count")).scalar()
    )
    return counts.select(column, num_salts.alias("_slices")).filter("_slices > 1")


def find_largest_keys(df: DataFrame, rows_per_salt: int = _ROWS_PER_SALT) -> DataFrame:
    """Return ``(_key, _slices)``, the salt counts of at most ``_MAX_SALTED_KEYS`` keys, small enough to broadcast.

    Keys beyond that limit have too small a share of the rows to matter. Row counts are estimated from a
    hash-based sample, which avoids shuffling all keys.
    """
    sampled = df.filter(pmod(F.hash(*df.columns), lit(_SAMPLE_ONE_IN)) == 0)
    salt_counts = sampled.groupBy("_key").agg(
        ceil(count("*") * _SAMPLE_ONE_IN / rows_per_salt).alias("_slices")
    )
    return (
        salt_counts.filter("_slices > 1")
        .orderBy(desc("_slices"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
