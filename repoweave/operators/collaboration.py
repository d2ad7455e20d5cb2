"""Triangle counts and k-core decomposition of the undirected developer graph."""

import sys
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from repoweave.functions.numbers import pair_count
from repoweave.model import Graph
from repoweave.operators.edges import symmetrize_edges, degrees, linked_pairs
from repoweave.operators.loops import GraphLoop, phase_lengths
from repoweave.operators.overlaps import shared_groups
from repoweave.operators.skew import hub_join, build_join_prefilter
from repoweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

# Edges are pruned and repartitioned only when at most this fraction of them is still active.
_SHRINK_RATIO = 0.25


def developer_triangles(graph: Graph) -> DataFrame:
    """Return each developer's collaborator count, triangle count and clustering coefficient.

    Each triangle is found once, as a lower-id neighbour common to both endpoints of an edge. The cost depends
    on the endpoint with fewer such neighbours, and pairs of a developer's collaborators are never enumerated.
    """
    pairs = materialize(linked_pairs(graph, "actor"))
    triangles = shared_groups(pairs, pairs.selectExpr("dst AS member", "src AS group"))
    triangle_vertices = triangles.selectExpr("explode(array(src, dst, group)) AS id")
    triangle_counts = _attach_developer_metrics(
        graph, pairs, triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    )
    return triangle_counts.withColumn(
        "clustering", try_divide("triangles", pair_count("collaborators"))
    )


@releases_scratch
def core_numbers(graph: Graph) -> DataFrame:
    """Return each developer's core number: the largest k for which it is in a subgraph of minimum degree k.

    Estimates start at the degree and decrease to the h-index of the neighbours' estimates until convergence
    (Montresor et al., 2013). Neighbours are counted per estimate before sorting, and m edges allow only about
    2 * sqrt(m) distinct estimates, so window partitions stay small even for hubs. Each vertex stores this
    histogram, so it only needs messages from neighbours whose estimates have just decreased.

    A decrease from a to b can only lower estimates in (b, a]. After each phase of several iterations, estimates
    outside the range of the latest decreases are therefore final, and only edges into the other vertices are
    needed. Their histograms stay in place and are shuffled during a phase only after a decrease has changed them.
    """
    pairs = materialize(linked_pairs(graph, "actor"))
    bound_aggs = {
        "low": expr("min(if(core < was, core, NULL))"),
        "high": expr("max(if(core < was, was, NULL))"),
    }
    degree = expr("aggregate(counts.neighbours, 0L, (total, count) -> total + count)")

    # Initialize every estimate as a decrease from a sentinel maximum to the vertex degree.
    state = degrees(pairs).select(
        "id", lit(sys.maxsize).alias("was"), col("degree").alias("core")
    )
    state = state.withColumn(
        "counts", expr("array(struct(core AS level, core AS neighbours))")
    )
    state, active_metrics = materialize_with_metrics(
        state, links=F.sum(degree), most=F.max(degree)
    )
    edges = symmetrize_edges(pairs)
    active = state
    converged = []
    phase_schedule = phase_lengths()
    while partitioned_edge_count := active_metrics["links"]:
        if converged:
            targets = active.selectExpr("id AS dst")
            edges = hub_join(
                build_join_prefilter(targets)(edges, "dst"), targets, "dst", "left_semi"
            )
        with GraphLoop(edges.union(active.select("id", "id"))) as loop:
            while (
                active_metrics["links"] or 0
            ) > _SHRINK_RATIO * partitioned_edge_count:
                with loop.held(active.withColumn("was", col("core"))) as resting:
                    step = partial(
                        _update_core_estimates,
                        loop,
                        resting,
                        loop.is_crowd(active_metrics["most"]),
                    )
                    changed, bounds = loop.advance(
                        state.filter("core < was"),
                        step,
                        next(phase_schedule),
                        **bound_aggs,
                    )
                    is_active = col("core").between(
                        (bounds["low"] or 0) + 1, bounds["high"] or 0
                    )
                    active_degree = when(is_active, degree)
                    state = changed.unionByName(
                        resting.join(changed.select("id"), "id", "left_anti")
                    )
                    state, active_metrics = materialize_with_metrics(
                        state, links=F.sum(active_degree), most=F.max(active_degree)
                    )
                active = state.filter(is_active)
                converged.append(state.filter(~is_active))
        edges = loop.edges.filter("src <> dst")
    cores = reduce(DataFrame.unionByName, converged or [state]).selectExpr(
        "id", "int(core) AS core_number"
    )
    return _attach_developer_metrics(graph, pairs, cores)


def _update_core_estimates(
    loop: GraphLoop, resting: DataFrame, combine: bool, estimates: DataFrame
) -> DataFrame:
    """Run one iteration over ``(id, was, core, counts)``, adding any ``resting`` vertices whose counts change.

    This takes one shuffle. ``combine`` adds another to pre-aggregate identical messages, which avoids skew at hubs.
    """
    messages = loop.along(estimates).filter("src = dst OR core < was")
    messages = messages.selectExpr(
        "dst AS id",
        "if(src = dst, 0, was) AS was",
        "core",
        "if(src = dst, counts, NULL) AS own",
    )
    messages = (
        messages.groupBy(*messages.columns).count()
        if combine
        else messages.selectExpr("*", "1L AS count")
    )
    received = messages.join(
        resting.selectExpr("id", "core AS rested_at", "counts AS rested"), "id"
    )
    received = received.filter("own IS NOT NULL OR core < rested_at")
    received = received.selectExpr(
        "*", "row_number() OVER (PARTITION BY id ORDER BY own IS NULL) = 1 AS leads"
    )
    delta_sql = "array(struct(was AS level, -count AS neighbours), struct(core AS level, count AS neighbours))"
    partial_counts = received.selectExpr(
        "id",
        "if(own IS NULL, rested_at, core) AS was",
        f"inline(coalesce(own, if(leads, concat(rested, {delta_sql}), {delta_sql})))",
    )
    histogram = partial_counts.groupBy("id", "level").agg(
        expr("min(was) AS was"), expr("sum(neighbours) AS neighbours")
    )
    histogram = histogram.selectExpr(
        "*", "sum(neighbours) OVER (PARTITION BY id ORDER BY level DESC) AS at_least"
    )
    updated = histogram.groupBy("id").agg(
        expr("min(was) AS was"),
        expr("max(least(level, at_least)) AS core"),
        expr(
            "collect_list(if(neighbours <> 0, struct(level, neighbours), NULL)) AS counts"
        ),
    )
    # Estimates at or above a vertex's own are equivalent for its h-index, so merge them into one bin.
    top_bin_sql = "aggregate(counts, 0L, (total, tally) -> total + if(tally.level < core, 0, tally.neighbours))"
    capped_counts_sql = f"array_append(filter(counts, tally -> tally.level < core), (core AS level, {top_bin_sql} AS neighbours))"
    return updated.selectExpr("id", "was", "core", f"{capped_counts_sql} AS counts")


def _attach_developer_metrics(
    graph: Graph, pairs: DataFrame, metrics: DataFrame
) -> DataFrame:
    developers = (
        graph.actors.select("id")
        .join(degrees(pairs), "id", "left")
        .join(metrics, "id", "left")
    )
    return developers.fillna(0).withColumnsRenamed(
        {"id": "actor_id", "degree": "collaborators"}
    )
