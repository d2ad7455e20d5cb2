"""Maximum spanning forest of the repository graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from repoweave.model import Graph
from repoweave.operators.edges import (
    symmetrize_edges,
    edges_between,
    canonicalize_edges,
    positive_edges,
    with_endpoint_attributes,
)
from repoweave.operators.skew import spread_join, with_group_totals
from repoweave.sources.scratch import Trail, materialize, releases_scratch


@releases_scratch
def repo_backbone(graph: Graph) -> DataFrame:
    """Return the maximum spanning forest of the positive-weight edges as ``(repo_a, repo_b, weight, component)``.

    Each pair uses its maximum edge weight in either direction, with ties broken by smaller ids. In each
    iteration, every component selects its best edge to another component and the two are merged (Boruvka's
    algorithm). This at least halves the number of components, and only the first iteration reads all edges.
    """
    edges = canonicalize_edges(positive_edges(edges_between(graph, "repo", "repo")))
    candidate_edges = edges.selectExpr(
        "src", "dst", "struct(-weight AS cost, src AS repo_a, dst AS repo_b) AS link"
    )
    edge_checkpoints = Trail(graph.spark)
    forest_checkpoints = Trail(graph.spark)
    forest = candidate_edges.selectExpr("src AS piece", "link").limit(0)
    while True:
        best_per_pair = candidate_edges.groupBy("src", "dst").agg(
            F.min("link").alias("link")
        )
        cross_edges, metrics = edge_checkpoints.save(best_per_pair, count=count("*"))
        if not metrics["count"]:
            break
        best_per_component = (
            symmetrize_edges(cross_edges)
            .groupBy("src")
            .agg(expr("min(struct(link, dst)) AS best"))
        )
        selected_edges = materialize(best_per_component.select("src", "best.*"))
        # In each merged group, exactly two components select the same edge. The smaller id becomes the root.
        parents = with_group_totals(selected_edges, "link", takers=count("*"))
        parents = parents.selectExpr(
            "src AS id", "if(takers = 2 AND src < dst, src, dst) AS root", "link"
        )
        roots = _resolve_roots(materialize(parents.drop("link")))
        extended_forest = forest.union(
            parents.filter("id <> root").select("id", "link")
        )
        forest_with_roots = spread_join(
            extended_forest, roots.toDF("piece", "root"), "piece", "left"
        )
        forest = forest_checkpoints.save(
            forest_with_roots.selectExpr("coalesce(root, piece) AS piece", "link")
        ).rows
        candidate_edges = canonicalize_edges(
            with_endpoint_attributes(cross_edges, roots).selectExpr(
                "src_root AS src", "dst_root AS dst", "link"
            )
        )
    labelled_forest = with_group_totals(forest, "piece", component=F.min("link.repo_a"))
    return labelled_forest.selectExpr(
        "link.repo_a", "link.repo_b", "-link.cost AS weight", "component"
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(id, root)`` parent pointers to their roots by pointer jumping, four hops per iteration."""
    checkpoints = Trail(parents.sparkSession)

    def follow_pointers(rows: DataFrame, pointers: DataFrame) -> DataFrame:
        return spread_join(
            rows.selectExpr("id", "root AS via"), pointers.toDF("via", "root"), "via"
        )

    while True:
        rows, metrics = checkpoints.save(
            reduce(follow_pointers, [parents] * 4), moving=expr("count_if(via <> root)")
        )
        parents = rows.select("id", "root")
        if not metrics["moving"]:
            return parents
