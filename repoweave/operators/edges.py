"""Edge table transformations shared by the other operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, least, lit, when

from repoweave.functions.numbers import finite_or_null, is_positive
from repoweave.model import Graph
from repoweave.operators.skew import hub_join, build_join_prefilter


def positive_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with a finite, positive weight."""
    return edges.filter(is_positive("weight"))


def edges_between(graph: Graph, source_label: str, target_label: str) -> DataFrame:
    """Return the edges from ``source_label`` vertices to ``target_label`` vertices. The labels may be equal."""
    ids = {
        label: graph.vertices(label).select("id")
        for label in (source_label, target_label)
    }
    prefilters = {label: build_join_prefilter(keys) for label, keys in ids.items()}
    edges = prefilters[target_label](
        prefilters[source_label](graph.edges, "src"), "dst"
    )
    src_matched = hub_join(
        edges, ids[source_label].toDF("src"), "src", "left_semi", graph.edges
    )
    return hub_join(
        src_matched, ids[target_label].toDF("dst"), "dst", "left_semi", graph.edges
    )


def with_endpoint_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the columns of ``vertices`` (one row per ``id``) to both endpoints, as ``src_*`` and ``dst_*``."""
    joined = edges
    for endpoint in ("src", "dst"):
        attributes = vertices.toDF(
            *(
                endpoint if column == "id" else f"{endpoint}_{column}"
                for column in vertices.columns
            )
        )
        joined = hub_join(joined, attributes, endpoint, how, like=edges)
    return joined


def with_endpoint_labels(graph: Graph, edges: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label``. 'repo' takes precedence over 'actor'; unmatched ids get 'unknown'."""
    labels = (
        graph.vertices()
        .groupBy("id")
        .agg(bool_or(col("label") == "repo").alias("is_repo"))
    )
    label_template = "CASE {}_is_repo WHEN true THEN 'repo' WHEN false THEN 'actor' ELSE 'unknown' END AS {}_label"
    return with_endpoint_attributes(edges, labels, "left").selectExpr(
        *edges.columns,
        label_template.format("src", "source"),
        label_template.format("dst", "target"),
    )


def named_edges(edges: DataFrame, vertices: DataFrame, scope: str) -> DataFrame:
    """Return ``(scope, source, target, ...)`` for edges with both endpoints in ``vertices`` and the same ``scope``."""
    with_source = hub_join(
        edges, vertices.selectExpr(scope, "id AS src", "name AS source"), "src"
    )
    with_names = hub_join(
        with_source,
        vertices.selectExpr(scope, "id AS dst", "name AS target"),
        [scope, "dst"],
        like=edges,
    )
    return with_names.drop("src", "dst")


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.selectExpr("explode(array(src, dst)) AS id").distinct()


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src < dst``."""
    return edges.filter("src <> dst").withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass."""
    attribute_columns = [
        column for column in edges.columns if column not in ("src", "dst")
    ]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_columns
    )


def with_self_loops(links: DataFrame, **values: float) -> DataFrame:
    """Add one self-loop per vertex to symmetric ``links``, so each vertex receives its own state in a step."""
    self_loops = links.selectExpr("src", "src AS dst").distinct()
    return links.unionByName(
        self_loops.withColumns({name: lit(value) for name, value in values.items()})
    )


def linked_pairs(graph: Graph, label: str) -> DataFrame:
    """Return one row with ``src < dst`` per pair of ``label`` vertices connected in either direction."""
    return (
        canonicalize_edges(edges_between(graph, label, label))
        .select("src", "dst")
        .distinct()
    )


def weighted_pairs(graph: Graph, label: str) -> DataFrame:
    """Return ``linked_pairs`` for positive edges only, with ``weight`` summed over both directions."""
    edges = canonicalize_edges(positive_edges(edges_between(graph, label, label)))
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def degrees(pairs: DataFrame) -> DataFrame:
    """Return ``(id, degree)``, given one row per linked pair."""
    return (
        pairs.selectExpr("explode(array(src, dst)) AS id")
        .groupBy("id")
        .agg(count("*").alias("degree"))
    )


def contributions(graph: Graph) -> DataFrame:
    """Return the distinct ``(actor_id, repo_id)`` pairs connected by an edge of any weight."""
    return (
        edges_between(graph, "actor", "repo")
        .selectExpr("src AS actor_id", "dst AS repo_id")
        .distinct()
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return the count and total weight of the outgoing and incoming edges of each endpoint."""
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (id, leaves)",
        "coalesce(weight, 0D) AS weight",
    )
    return endpoints.groupBy("id").agg(
        expr("count_if(leaves) AS out_edges"),
        expr("count_if(NOT leaves) AS in_edges"),
        expr("sum(if(leaves, weight, 0D)) AS out_weight"),
        expr("sum(if(leaves, 0D, weight)) AS in_weight"),
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row per unordered pair, with its edge count and the sum of finite weights in each direction."""
    is_forward = col("src") <= col("dst")
    weight = finite_or_null("weight")
    return edges.groupBy(
        least("src", "dst").alias("low_id"), greatest("src", "dst").alias("high_id")
    ).agg(
        count("*").alias("edges"),
        F.sum(when(is_forward, weight)).alias("forward_weight"),
        F.sum(when(~is_forward, weight)).alias("backward_weight"),
    )
