"""Approximate aggregations using mergeable sketches, for cases where exact results would shuffle too much data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
)

from repoweave.functions.numbers import is_finite
from repoweave.model import Graph
from repoweave.operators.edges import with_endpoint_labels
from repoweave.operators.influence import with_owners
from repoweave.operators.skew import hub_join, build_join_prefilter, spread_join
from repoweave.sources.scratch import materialize

# 2^13 HyperLogLog registers give a standard error of 1.15%. Small sets are stored as short exact lists.
_LOG_REGISTERS = 13

# Maximum number of hub sketches to broadcast (about 4 KB each, largest first), and their minimum cardinality.
_MOST_HUBS = 4000
_LEAST_HUB_AUDIENCE = 256


def estimate_developers_per_owner(graph: Graph) -> DataFrame:
    """Return each owner's developer-to-repository edge count and approximate distinct developer count."""
    owners = with_owners(graph.repos).selectExpr("id AS dst", "owner")
    developer_edges = hub_join(
        graph.edges, graph.actors.selectExpr("id AS src"), "src", "left_semi"
    )
    return (
        hub_join(developer_edges, owners, "dst", like=graph.edges)
        .groupBy("owner")
        .agg(
            count("*").alias("edges"),
            hll_sketch_estimate(hll_sketch_agg("src", _LOG_REGISTERS)).alias(
                "developers"
            ),
        )
    )


def estimate_two_hop_audience(graph: Graph) -> DataFrame:
    """Estimate how many vertices can reach each repository within two hops, including the repository itself.

    Each vertex gets an HLL sketch of its in-neighbours, and each repository unions its in-neighbours' sketches. This
    shuffles at most a few kilobytes per edge instead of the source's full audience. Edges from the largest
    hubs carry only the hub's id, and the sketch is added by a broadcast join at the end.
    """
    self_loops = graph.repos.selectExpr("id AS src", "id AS dst")
    edges_with_loops = (
        graph.edges.selectExpr("stack(2, src, dst, src, src) AS (src, dst)")
        .unionByName(self_loops)
        .distinct()
    )
    one_hop_sketches = materialize(
        edges_with_loops.groupBy("dst")
        .agg(hll_sketch_agg("src", _LOG_REGISTERS))
        .toDF("src", "sketch")
    )
    cardinality = hll_sketch_estimate("sketch")
    hub_sketches = materialize(
        one_hop_sketches.filter(cardinality >= _LEAST_HUB_AUDIENCE)
        .orderBy(cardinality.desc(), "src")
        .limit(_MOST_HUBS)
    )
    hub_ids = broadcast(hub_sketches.selectExpr("src AS hub"))
    edges_to_repos = build_join_prefilter(self_loops.select("dst"), "inner")(
        edges_with_loops, "dst"
    )
    edge_sketches = spread_join(
        edges_to_repos,
        one_hop_sketches.join(hub_ids, expr("src = hub"), "left_anti"),
        "src",
        "left",
    )
    # Map-side aggregation sorts and spills the sketches, which only pays off for hubs because of their high fan-in.
    flagged_edges = edge_sketches.join(hub_ids, expr("dst = hub"), "left")
    edges_to_hubs = flagged_edges.filter("hub IS NOT NULL")
    edges_to_non_hubs = flagged_edges.filter("hub IS NULL").repartition("dst")
    audiences = _estimate_audience_sizes(edges_to_hubs, hub_sketches).union(
        _estimate_audience_sizes(edges_to_non_hubs, hub_sketches)
    )
    return audiences.join(graph.repos.select("id").distinct(), "id")


def _estimate_audience_sizes(
    edge_sketches: DataFrame, hub_sketches: DataFrame
) -> DataFrame:
    """Aggregate ``(src, dst, sketch)`` to ``(id, audience)``, looking up null sketches in ``hub_sketches`` by ``src``."""
    partial_unions = edge_sketches.groupBy(col("dst").alias("id")).agg(
        expr("if(count(sketch) > 0, hll_union_agg(sketch), NULL) AS united"),
        expr("collect_list(if(sketch IS NULL, src, NULL)) AS lacking"),
    )
    with_hub_sketches = partial_unions.selectExpr(
        "id",
        "if(size(lacking) = 0, hll_sketch_estimate(united), NULL) AS audience",
        "if(size(lacking) > 0, united, NULL) AS united",
        "explode_outer(lacking) AS src",
    ).join(broadcast(hub_sketches), "src", "left")
    merged_sketches = with_hub_sketches.selectExpr(
        "id", "audience", "coalesce(hll_union(united, sketch), sketch) AS sketch"
    )
    estimate = expr(
        "coalesce(max(audience), hll_sketch_estimate(hll_union_agg(sketch))) AS audience"
    )
    return merged_sketches.groupBy("id").agg(estimate)


def estimate_weight_quantiles(
    graph: Graph,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the finite weights by source and target label, to within ``rank_error`` in rank."""
    labelled_edges = with_endpoint_labels(
        graph, graph.edges.filter(is_finite("weight"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = labelled_edges.groupBy("source_label", "target_label").agg(
        lit(list(percentiles)).alias("percentile"),
        count("*").alias("edges"),
        percentile_approx("weight", fractions, math.ceil(2 / rank_error)).alias(
            "weight"
        ),
    )
    quantiles = summaries.select(
        "source_label",
        "target_label",
        "edges",
        inline(arrays_zip("percentile", "weight")),
    )
    return quantiles.select(
        "source_label", "target_label", "percentile", "edges", "weight"
    )


def find_heavy_hitters(edges: DataFrame, share: float = 0.0005) -> DataFrame:
    """Return ``(side, id, edges)`` for every id that is the ``src``, or the ``dst``, of at least ``share`` of the rows.

    Map-side partial aggregation keeps the shuffle small enough to compute exact counts.
    """
    endpoints = edges.selectExpr("stack(2, 'src', src, 'dst', dst) AS (side, id)")
    endpoint_counts = endpoints.groupBy("side", "id").agg(count("*").alias("edges"))
    return endpoint_counts.filter(
        col("edges") >= share * edges.select(count("*")).scalar()
    )
