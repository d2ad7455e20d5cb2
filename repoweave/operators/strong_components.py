"""Strongly connected components of the repository graph.

Label propagation finds each vertex's minimum ancestor label and minimum descendant label. If the two are
equal, the vertex belongs to that label's component. Otherwise, vertices in the same component still share
both labels, so edges whose endpoints differ are dropped and the process repeats on the remaining graph.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    max_by,
    xxhash64,
)

from repoweave.model import Graph
from repoweave.operators.components import name_groups
from repoweave.operators.edges import (
    edges_between,
    positive_edges,
    vertex_degrees,
    with_endpoint_attributes,
)
from repoweave.operators.loops import STEPS_PER_JOB, GraphLoop, by_target
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import (
    MaterializedResult,
    Trail,
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

_MIN_LABEL = -(2**63)


@releases_scratch
def find_strong_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, component_size, closed)``, grouping repositories mutually reachable via positive edges.

    ``closed`` marks a component with no outgoing edges, which is therefore a rank sink.
    """
    repo_edges = positive_edges(edges_between(graph, "repo", "repo"))
    edges = materialize(repo_edges.filter("src <> dst").select("src", "dst").distinct())
    components = materialize(
        name_groups(_component_labels(graph.repos.select("id"), edges))
    )

    cross_edges = with_endpoint_attributes(
        edges, components.select("id", "component")
    ).filter("src_component <> dst_component")
    open_components = cross_edges.selectExpr(
        "src_component AS component", "true AS leaks"
    ).distinct()
    flagged = spread_join(components, open_components, "component", "left")
    return flagged.selectExpr(*components.columns, "leaks IS NULL AS closed")


def _component_labels(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, label)`` with one label per component. A vertex that is not on a cycle keeps its own label."""
    label = _hub_first_label(edges)
    assignments = [ids.withColumn("label", label).limit(0)]
    remaining = _trim_sources_and_sinks(edges)
    while remaining.measures["count"]:
        min_labels = _propagate_min_labels(remaining.rows, label)
        assignments.append(
            min_labels.filter("ancestor = descendant").selectExpr(
                "id", "ancestor AS label"
            )
        )
        labelled_edges = with_endpoint_attributes(
            remaining.rows, min_labels.filter("ancestor <> descendant")
        )
        same_label_edges = labelled_edges.filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        )
        remaining = _trim_sources_and_sinks(
            materialize(same_label_edges.select("src", "dst"))
        )
    labelled = ids.join(reduce(DataFrame.unionByName, assignments), "id", "left")
    return labelled.withColumn("label", coalesce("label", label))


def _hub_first_label(edges: DataFrame) -> Column:
    """Return a one-to-one hash of ``id`` that gives the best-connected vertex the smallest label.

    That vertex is almost always in the giant component, which is then resolved in the first pass.
    """
    degrees = vertex_degrees(edges.withColumn("weight", lit(1.0)))
    (hub_id,) = degrees.select(max_by("id", least("in_edges", "out_edges"))).first()
    return (
        xxhash64("id")
        .bitwiseXOR(xxhash64(lit(hub_id).cast("bigint")))
        .bitwiseXOR(_MIN_LABEL)
    )


def _trim_sources_and_sinks(edges: DataFrame) -> MaterializedResult:
    """Drop edges that leave a source vertex or enter a sink vertex, since they cannot be on a cycle."""
    without_sources = spread_join(
        edges, edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
    )
    trimmed = spread_join(
        without_sources, edges.selectExpr("src AS dst").distinct(), "dst", "left_semi"
    )
    return materialize_with_metrics(trimmed, count=count("*"))


def _propagate_min_labels(edges: DataFrame, label: Column) -> DataFrame:
    """Return ``(id, ancestor, descendant)``: the minimum label among each vertex's ancestors and its descendants."""
    ancestor = "min(if(forward, ancestor, NULL))"
    descendant = "min(if(backward, descendant, NULL))"
    own_ancestor = "min(if(src = dst, ancestor, NULL))"
    own_descendant = "min(if(src = dst, descendant, NULL))"
    with GraphLoop(_build_bidirectional_edges(edges)) as loop:

        def propagate(labels: DataFrame) -> DataFrame:
            return by_target(loop.along(labels).filter("changed OR src = dst")).agg(
                expr(
                    f"{ancestor} < {own_ancestor} OR {descendant} < {own_descendant} AS changed"
                ),
                expr(f"{ancestor} AS ancestor"),
                expr(f"{descendant} AS descendant"),
            )

        vertices = loop.edges.filter("src = dst").selectExpr(
            "src AS id", "true AS changed"
        )
        state = vertices.withColumns({"ancestor": label, "descendant": label})
        checkpoints = Trail(edges.sparkSession)
        while True:
            state, metrics = loop.advance(
                state, propagate, STEPS_PER_JOB, changed=count_if("changed")
            )
            if not metrics["changed"]:
                return state.drop("changed")
            state = checkpoints.save(_apply_pointer_jumping(state, label)).rows


def _build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return ``forward`` edges, reversed ``backward`` edges and self-loops flagged as both.

    This lets one loop run the forward and backward traversals together.
    """
    arcs = edges.selectExpr("""
        stack(4, src, dst, true, false,
                 dst, src, false, true,
                 src, src, true, true,
                 dst, dst, true, true) AS (src, dst, forward, backward)
    """)
    return arcs.groupBy("src", "dst").agg(
        *(bool_or(direction).alias(direction) for direction in ("forward", "backward"))
    )


def _apply_pointer_jumping(min_labels: DataFrame, label: Column) -> DataFrame:
    """Replace each vertex's ancestor with that ancestor's ancestor, and likewise for descendants.

    Reachability is transitive, so this is safe, and it traverses a long cycle in logarithmic time.
    """
    updated = min_labels
    for column in ("ancestor", "descendant"):
        joined = spread_join(
            updated, min_labels.select(label, column).toDF(column, "onward"), column
        )
        updates = {
            column: col("onward"),
            "changed": expr(f"changed OR onward < {column}"),
        }
        updated = joined.withColumns(updates).drop("onward")
    return updated
