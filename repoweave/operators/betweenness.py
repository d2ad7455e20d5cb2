"""Approximate betweenness centrality of developers, based on shortest path sampling.

Pairs of connected but non-adjacent developers are sampled at random, and one shortest path is sampled
uniformly for each pair. The fraction of those paths that pass through a developer estimates its betweenness
(Riondato and Kornaropoulos, 2016). The sample size is logarithmic in the number of developers.

Per-pair searches skip hubs. One BFS from each hub, shared by all pairs, counts the shortest paths through
it, and these receive their exact share of a pair's credit. Only paths that avoid the hubs are sampled.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    product,
    sequence,
    xxhash64,
    zeroifnull,
)

from repoweave.functions.numbers import unit_hash
from repoweave.model import Graph
from repoweave.operators.components import components_of
from repoweave.operators.edges import symmetrize_edges, degrees, linked_pairs
from repoweave.operators.loops import by_target
from repoweave.operators.searches import (
    breadth_first,
    find_hubs,
    hub_starts,
    shortest_paths,
)
from repoweave.operators.skew import with_running_totals, spread_join, with_group_totals
from repoweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

# The segment from the source to the first hub must avoid other hubs; the rest of the path may cross any.
_PATH_COUNT_BY_SIDE_SQL = "if(side = 0, free, paths)"


@releases_scratch
def developer_betweenness(
    graph: Graph, error: float = 0.03, failure_prob: float = 0.01
) -> DataFrame:
    """Return ``(actor_id, betweenness)`` for each non-isolated developer, normalized by the ordered pair count.

    With probability at least ``1 - failure_prob``, every estimate is within ``error`` of the true value.
    A developer on no shortest path gets exactly 0.
    """
    if not (0 < error < 1 and 0 < failure_prob < 1):
        raise ValueError(
            "the error and the failure probability must lie between 0 and 1"
        )
    pairs = materialize(linked_pairs(graph, "actor"))
    developers = components_of(degrees(pairs).select("id"), pairs).join(
        degrees(pairs), "id"
    )
    developers, metrics = materialize_with_metrics(
        developers.withColumn("strangers", expr("component_size - 1 - degree")),
        count=count("*"),
        distant_pairs=expr("sum(double(strangers))"),
    )
    if not metrics["distant_pairs"]:
        return developers.selectExpr("id AS actor_id", "0D AS betweenness")

    # Apply Hoeffding's inequality per developer and a union bound over all developers.
    target_sample_size = math.ceil(
        math.log(2 * metrics["count"] / failure_prob) / (2 * error**2)
    )
    sample = materialize_with_metrics(
        _sample_pairs(developers, pairs, target_sample_size / metrics["distant_pairs"]),
        size=count("*"),
    )
    path_credits = (
        _compute_path_credits(pairs, sample.rows)
        .groupBy("id")
        .agg(F.sum("credit").alias("count"))
    )

    non_adjacent_fraction = metrics["distant_pairs"] / (
        metrics["count"] * (metrics["count"] - 1)
    )
    estimate = zeroifnull(
        non_adjacent_fraction * col("count") / sample.measures["size"]
    )
    return (
        developers.join(path_credits, "id", "left")
        .select("id", estimate)
        .toDF("actor_id", "betweenness")
    )


def _sample_pairs(
    developers: DataFrame, adjacent_pairs: DataFrame, rate: float
) -> DataFrame:
    """Sample connected, non-adjacent ordered pairs at ``rate`` and return them as ``(search, start, id)``."""
    indexed = with_running_totals(developers, "component", ["id"], place=lit(1))
    num_draws = floor(rate * (col("component_size") - 1) + unit_hash("id"))
    sources = (
        indexed.filter((col("strangers") > 0) & (num_draws > 0))
        .withColumn("draw", explode(sequence(lit(1), num_draws)))
        .withColumn("search", xxhash64("id", "draw"))
        .withColumn(
            "place",
            expr("(place + pmod(search, component_size - 1)) % component_size + 1"),
        )
        .selectExpr("search", "component", "place", "id AS start")
    )
    sampled_pairs = sources.join(indexed, ["component", "place"]).selectExpr(
        "search", "start", "id", "least(start, id) AS src", "greatest(start, id) AS dst"
    )
    return sampled_pairs.join(adjacent_pairs, ["src", "dst"], "left_anti").drop(
        "src", "dst"
    )


def _compute_path_credits(pairs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return ``(id, credit)`` rows that sum to the fraction of each sampled pair's shortest paths through the id."""
    edges = symmetrize_edges(pairs)
    hubs = find_hubs(pairs)
    endpoints = sample.selectExpr("search", "stack(2, 0, start, 1, id) AS (side, id)")
    hub_distances = _bfs_from_hubs(edges, hubs)

    # A path through several hubs is counted only at the first one.
    hub_paths = spread_join(endpoints, hub_distances, "id").groupBy("search", "hub")
    hub_paths = materialize(
        hub_paths.agg(
            expr("sum(hops) AS hops"),
            product(expr(_PATH_COUNT_BY_SIDE_SQL)).alias("paths"),
        )
    )
    bounded_endpoints = endpoints.join(
        hub_paths.groupBy("search").agg(F.min("hops").alias("most_hops")),
        "search",
        "left",
    )
    candidate_paths = hub_paths.unionByName(
        shortest_paths(edges, bounded_endpoints, hubs), allowMissingColumns=True
    )
    shortest = materialize(
        with_group_totals(candidate_paths, "search", fewest=F.min("hops")).filter(
            "hops = fewest"
        )
    )
    shares = with_group_totals(shortest, "search", total=F.sum("paths")).withColumn(
        "credit", expr("paths / total")
    )

    sampled_credits = shares.selectExpr(
        "explode(slice(route, 2, size(route) - 2)) AS id", "credit"
    )
    hub_shares = shares.filter("hub IS NOT NULL").select("search", "hub", "credit")
    hub_credits = (
        hub_shares.join(sample, "search")
        .filter("hub NOT IN (start, id)")
        .selectExpr("hub AS id", "credit")
    )
    propagated_credits = (
        _propagate_credit_to_hubs(
            edges, hub_distances, hub_shares.join(endpoints, "search")
        )
        if hubs
        else []
    )
    return reduce(
        DataFrame.unionByName, [sampled_credits, hub_credits, *propagated_credits]
    )


def _bfs_from_hubs(edges: DataFrame, hubs: list[int]) -> DataFrame:
    """Count shortest paths from each hub as ``(hub, id, hops, paths, free)``; ``free`` paths avoid other hubs."""
    sources = hub_starts(edges, hubs, "1D AS paths", "1D AS free")
    if not hubs:
        return sources.selectExpr("search AS hub", "id", "0 AS hops", "paths", "free")
    hub_free_paths_sql = (
        f"if(max(dst) IN ({', '.join(f'{hub}L' for hub in hubs)}), 0D, sum(free))"
    )
    return breadth_first(
        edges, sources, paths="sum(paths)", free=hub_free_paths_sql
    ).withColumnRenamed("search", "hub")


def _propagate_credit_to_hubs(
    edges: DataFrame, hub_distances: DataFrame, endpoint_credits: DataFrame
) -> list[DataFrame]:
    """Propagate ``(hub, side, id, credit)`` towards each hub and return one ``(id, credit)`` DataFrame per hop.

    Each vertex splits its credit among its neighbours closer to the hub, in proportion to their path counts.
    """
    credits_by_hop = []
    frontier = (
        endpoint_credits.groupBy("hub", "side", "id")
        .agg(F.sum("credit").alias("credit"))
        .join(hub_distances, ["hub", "id"])
    )
    while True:
        senders = frontier.filter("hops > 1 AND credit > 0").selectExpr(
            "hub",
            "side",
            "id AS src",
            "hops - 1 AS hops",
            f"credit / {_PATH_COUNT_BY_SIDE_SQL} AS per_path",
        )
        messages = by_target(spread_join(senders, edges, "src"), "hub", "side", "hops")
        predecessors = messages.agg(F.sum("per_path").alias("per_path")).join(
            hub_distances, ["hub", "id", "hops"]
        )
        frontier, metrics = materialize_with_metrics(
            predecessors.withColumn(
                "credit", expr(f"per_path * {_PATH_COUNT_BY_SIDE_SQL}")
            ),
            far=F.max("hops"),
        )
        credits_by_hop.append(frontier.select("id", "credit"))
        if (metrics["far"] or 0) <= 1:
            return credits_by_hop
