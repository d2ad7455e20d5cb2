"""Two strategies for finding the edges within groups of vertices without a self-join.

Joining members to their edges on only one endpoint produces (memberships x degree) rows for a hub.
``join_edges_by_target_list`` and ``join_edges_by_target_ids`` avoid that fan-out for short lists, and
``shared_groups`` avoids it for groups of any size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from repoweave.operators.skew import find_largest_keys, many_to_many_join, spread_join

# Approximate number of edges per slice when splitting a high-degree source.
_EDGES_PER_SLICE = 64


def join_edges_by_target_list(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Join rows ``(kind, source, targets, ...)`` to the edges from ``source`` to any of ``targets``.

    ``edges`` is ``(kind, source, target, ...)`` and ``targets`` is a short array without duplicates. Names must not
    be null. Each list is shuffled as a single row, with every pair of names replaced by a 64-bit hash.
    """

    def hash_edge(target: Column) -> Column:
        return xxhash64("kind", "source", target)

    passthrough_cols = [
        column
        for column in sources.columns
        if column not in ("kind", "source", "targets")
    ]
    source_hash = F.hash("kind", "source").alias("src")
    target_lists = sources.select(
        *passthrough_cols, source_hash, transform("targets", hash_edge).alias("targets")
    )
    hashed_edges = edges.select("*", source_hash, hash_edge(col("target")).alias("dst"))
    return join_edges_by_target_ids(target_lists, hashed_edges).select(
        *edges.columns, *passthrough_cols
    )


def join_edges_by_target_ids(target_lists: DataFrame, edges: DataFrame) -> DataFrame:
    """Join rows ``(src, targets, ...)`` to the edges ``(src, dst, ...)`` with ``dst`` in the short array ``targets``.

    The edges of a high-degree source are sliced by target hash, and each list is joined only to the slices that
    its targets hash to.
    """
    return _join_matching_edges(target_lists, edges, lambda target: target)


def approx_join_edges_by_target_ids(
    target_lists: DataFrame, edges: DataFrame
) -> DataFrame:
    """Like ``join_edges_by_target_ids``, but may include other edges of the same sources for the caller to filter out.

    Each id is shuffled as a 16-bit hash, giving a false positive rate of about 1 in 65,536 pairs.
    """
    return _join_matching_edges(
        target_lists,
        edges,
        lambda target: shiftright(F.hash(target.cast("bigint")), 16).cast("smallint"),
    )


def _join_matching_edges(
    target_lists: DataFrame, edges: DataFrame, encode_id: Callable[[Column], Column]
) -> DataFrame:
    def slice_index(target: Column) -> Column:
        return pmod(F.hash(target.cast("bigint")), coalesce("_slices", lit(1)))

    hot_keys = find_largest_keys(
        edges.withColumnRenamed("src", "_key"), _EDGES_PER_SLICE
    )
    sliced_edges, target_lists = (
        df.join(broadcast(hot_keys.toDF("src", "_slices")), "src", "left")
        for df in (edges, target_lists)
    )
    sliced_edges = sliced_edges.withColumn("_slice", slice_index(col("dst"))).drop(
        "_slices"
    )
    sliced_lists = target_lists.withColumn(
        "_slice", explode(array_distinct(transform("targets", slice_index)))
    )
    slice_targets = F.filter(
        "targets", lambda target: slice_index(target) == col("_slice")
    )
    # Force a sort-merge join: Spark estimates the lists to be as small as their source table and might broadcast them.
    sliced_lists = (
        sliced_lists.withColumn("targets", transform(slice_targets, encode_id))
        .drop("_slices")
        .hint("merge")
    )
    is_match = array_contains("targets", encode_id(col("dst")))
    return (
        sliced_lists.join(sliced_edges, ["src", "_slice"])
        .filter(is_match)
        .drop("_slice", "targets")
    )


def shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per row of ``pairs`` ``(src, dst, ...)`` and ``group`` that contains both endpoints.

    ``memberships`` holds distinct ``(member, group)`` rows. Each pair is expanded by the endpoint with fewer
    groups and semi-joined on the other, so pairing a hub with a low-degree vertex is cheap.
    """
    group_counts = memberships.groupBy("member").count()
    pairs_with_counts = spread_join(
        pairs, group_counts.toDF("src", "_src_groups"), "src"
    )
    pairs_with_counts = spread_join(
        pairs_with_counts, group_counts.toDF("dst", "_dst_groups"), "dst"
    )
    oriented_pairs = pairs_with_counts.selectExpr(
        *pairs.columns,
        "if(_src_groups <= _dst_groups, src, dst) AS member",
        "if(_src_groups <= _dst_groups, dst, src) AS _other",
    )
    candidate_groups = (
        many_to_many_join(oriented_pairs, memberships, "member")
        .drop("member")
        .withColumnRenamed("_other", "member")
    )
    return spread_join(
        candidate_groups, memberships, ["member", "group"], "left_semi"
    ).drop("member")
