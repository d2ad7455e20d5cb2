"""Clean and deduplicate a graph snapshot, and diff edge tables to sync them with another system."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from repoweave.functions.numbers import finite_or_null, is_finite, is_positive
from repoweave.model import Graph
from repoweave.operators.edges import with_endpoint_attributes
from repoweave.operators.skew import with_group_totals
from repoweave.sources.scratch import materialize


class RepairResult(NamedTuple):
    """The output of ``repair_graph``.

    Each table in ``graph`` has an extra ``input_rows`` column, the number of valid input rows merged into each row.
    ``mapping`` is ``(id, merged_id)`` for every valid vertex. ``rejects`` holds each rejected input row with its
    ``label`` ('repo', 'actor' or 'relationship') and a ``reason``.
    """

    graph: Graph
    mapping: DataFrame
    rejects: DataFrame


def repair_graph(graph: Graph) -> RepairResult:
    """Merge same-name vertices into the smallest id, remap their edges, and keep the maximum weight per pair.

    Vertices with a null name and actors whose id collides with a repository's are rejected. An edge is rejected if
    an endpoint is missing or rejected, if it is a self-loop after merging, or if its weight is not positive and
    finite. The repair is idempotent.
    """
    repo_ids = graph.repos.selectExpr("id", "'id of a repository' AS reason")
    flagged_vertices = graph.vertices("repo").unionByName(
        graph.vertices("actor").join(repo_ids, "id", "left"), True
    )
    flagged_vertices = flagged_vertices.withColumn(
        "reason", expr("if(name IS NULL, 'no name', reason)")
    )
    valid_vertices = materialize(
        with_group_totals(
            flagged_vertices.filter("reason IS NULL"),
            ["label", "name"],
            merged_id=F.min("id"),
        )
    )
    vertices = valid_vertices.groupBy(
        "label", col("merged_id").alias("id"), "name"
    ).agg(
        F.max(finite_or_null("influence")).alias("influence"),
        count("*").alias("input_rows"),
    )

    mapping = valid_vertices.select("id", "merged_id")
    reject_reason = (
        when(
            expr("src_merged_id IS NULL OR dst_merged_id IS NULL"),
            "end is not a kept vertex",
        )
        .when(expr("src_merged_id = dst_merged_id"), "self-loop")
        .when(
            ~is_positive("weight").eqNullSafe(True), "weight is not positive and finite"
        )
    )
    remapped_edges = materialize(
        with_endpoint_attributes(graph.edges, mapping, "left").withColumn(
            "reason", reject_reason
        )
    )
    edges = (
        remapped_edges.filter("reason IS NULL")
        .groupBy("src_merged_id", "dst_merged_id")
        .agg(F.max("weight"), count("*"))
    )
    repaired = Graph(
        vertices.filter("label = 'repo'").selectExpr(
            "id", "name AS repo_name", "influence", "input_rows"
        ),
        vertices.filter("label = 'actor'").selectExpr(
            "id", "name AS actor_login", "input_rows"
        ),
        edges.toDF("src", "dst", "weight", "input_rows"),
    )
    flagged_rows = flagged_vertices.unionByName(
        remapped_edges.selectExpr(
            "'relationship' AS label", "src", "dst", "weight", "reason"
        ),
        True,
    )
    return RepairResult(repaired, mapping, flagged_rows.filter("reason IS NOT NULL"))


def diff_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates from ``old`` to ``new`` as ``(src, dst, action, old_weight, new_weight)``.

    On each side, a pair takes its maximum finite weight and is treated as absent if it has none.
    """
    sides = [
        edges.filter(is_finite("weight")).select(
            "src", "dst", col("weight").alias(weight_col)
        )
        for weight_col, edges in (("old_weight", old), ("new_weight", new))
    ]
    pairs = (
        sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("src", "dst")
    )
    pair_weights = pairs.agg(
        F.max("old_weight").alias("old_weight"), F.max("new_weight").alias("new_weight")
    )
    action_expr = "CASE WHEN old_weight IS NULL THEN 'insert' WHEN new_weight IS NULL THEN 'delete' ELSE 'update' END"
    changed_pairs = pair_weights.filter("NOT old_weight <=> new_weight")
    return changed_pairs.selectExpr(
        "src", "dst", f"{action_expr} AS action", "old_weight", "new_weight"
    )
