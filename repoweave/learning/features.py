"""Structural graph features for repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, log1p, when

from repoweave.functions.numbers import is_positive
from repoweave.model import Graph
from repoweave.operators.skew import spread_join


def repo_features(graph: Graph) -> DataFrame:
    """Return ``repos`` with degree and weight features, counting distinct neighbours other than the repository:

    * ``developers`` and ``repos_in``, its in-degrees by vertex type, and ``repos_out``, its out-degree to repositories;
    * ``developer_weight`` and ``repo_weight``, the sum of ln(1 + max positive weight) over those in-neighbours;
    * ``self_loop``, 1 if it has an edge to itself.
    """
    strength = F.max(when(is_positive("weight"), log1p("weight"))).alias("strength")
    distinct_edges = graph.edges.groupBy("src", "dst").agg(strength)
    adjacency = distinct_edges.selectExpr(
        "stack(2, dst, src, true, src, dst, false) AS (id, other, incoming)", "strength"
    )
    labelled = spread_join(
        adjacency, graph.vertices().selectExpr("id AS other", "label"), "other"
    )
    from_actor, from_repo = (
        f"id <> other AND incoming AND label = '{label}'" for label in ("actor", "repo")
    )
    features = labelled.groupBy("id").agg(
        expr(f"count_if({from_actor}) AS developers"),
        expr(f"count_if({from_repo}) AS repos_in"),
        expr("count_if(id <> other AND NOT incoming AND label = 'repo') AS repos_out"),
        expr(f"sum(strength) FILTER (WHERE {from_actor}) AS developer_weight"),
        expr(f"sum(strength) FILTER (WHERE {from_repo}) AS repo_weight"),
        expr("max(int(id = other)) AS self_loop"),
    )
    return graph.repos.join(features, "id", "left").fillna(0, features.columns)
