"""Reports on network membership, coverage and changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    expr,
    flatten,
    greatest,
    least,
    size,
    transform,
    try_divide,
    when,
)

from repoweave.functions.numbers import is_positive, pair_count
from repoweave.model import NETWORK_SIZE, Graph
from repoweave.operators.candidates import (
    NETWORK_KEY,
    dedupe_candidates,
    get_incoming_edges,
    in_neighbors,
    member_vertices,
    seed_vertices,
    top_candidates,
)
from repoweave.operators.changes import changed_graph, touched_seeds
from repoweave.operators.edges import named_edges
from repoweave.operators.overlaps import join_edges_by_target_list
from repoweave.operators.skew import spread_join, top_k


def induced_peer_edges(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return each linked ordered pair of a network's candidate names, with its maximum weight.

    ``shown`` is true if the chart draws the edge, that is, if the source ranks before the target.
    """
    sources = dedupe_candidates(
        top_candidates(in_neighbors(graph), k), drop_seed=False
    ).selectExpr(
        *NETWORK_KEY,
        "name AS source",
        "array_remove(array_distinct(slice(names, pos, size(names))), name) AS later",
        "slice(names, 1, pos - 1) AS earlier",
    )
    target_lists = sources.selectExpr(
        *NETWORK_KEY,
        "source",
        "stack(2, true, later, false, array_except(earlier, later)) AS (shown, targets)",
    )
    edges = named_edges(graph.edges, member_vertices(graph), "kind")
    max_weights = edges.groupBy("kind", "source", "target").agg(
        F.max("weight").alias("weight")
    )
    matched_edges = join_edges_by_target_list(
        target_lists.filter("size(targets) > 0"), max_weights
    )
    return matched_edges.select(*NETWORK_KEY, "source", "target", "weight", "shown")


def network_coverage(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return each network's incoming edge count, top-``k`` weight share and number of ties excluded at the cutoff.

    Names only break ties and do not affect these metrics, so edges are grouped by weight
    and only each seed's ``k`` highest weights are ranked.
    """
    weight_counts = in_neighbors(graph).groupBy(*NETWORK_KEY, "weight").count()
    positive_weight = when(is_positive("weight"), col("weight")).otherwise(0.0)
    totals = weight_counts.groupBy(*NETWORK_KEY).agg(
        F.sum("count").alias("incoming_edges"),
        F.sum(positive_weight * col("count")).alias("all_weight"),
    )
    weight_desc = desc_nulls_last("weight")
    preceding_count = F.sum("count").over(
        Window.partitionBy(*NETWORK_KEY).orderBy(weight_desc)
    ) - col("count")
    top_weights = top_k(weight_counts, NETWORK_KEY, [weight_desc], k).withColumn(
        "taken", least("count", k - preceding_count)
    )
    top_totals = (
        top_weights.filter("taken > 0")
        .groupBy(*NETWORK_KEY)
        .agg(
            F.sum(positive_weight * col("taken")).alias("top_weight"),
            expr("sum(count - taken) AS tied_out"),
        )
    )
    return totals.join(top_totals, NETWORK_KEY).selectExpr(
        *NETWORK_KEY,
        "incoming_edges",
        "try_divide(top_weight, all_weight) AS weight_share",
        "tied_out",
    )


def developer_cohesion(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return the link count, density and connected component (team) statistics of each developer network."""
    members = dedupe_candidates(top_candidates(in_neighbors(graph, ["developer"]), k))
    members = members.withColumn("roster", expr("sort_array(array_distinct(names))"))
    sources = members.selectExpr(
        *NETWORK_KEY,
        "name AS source",
        "slice(roster, int(array_position(roster, name)) + 1, size(roster)) AS targets",
    )
    edges = named_edges(graph.edges, member_vertices(graph, ["developer"]), "kind")
    pairs = edges.selectExpr(
        "kind", "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()
    links = (
        join_edges_by_target_list(sources, pairs)
        .groupBy("seed")
        .agg(expr("collect_list(struct(source, target)) AS links"))
    )

    networks = (
        members.filter("pos = 1").select("seed", "roster").join(links, "seed", "left")
    )
    networks = networks.withColumn("links", expr("coalesce(links, array())"))
    return networks.withColumn(
        "teams", _connected_components(col("roster"), col("links"))
    ).select(
        "seed",
        size("roster").alias("developers"),
        size("links").alias("links"),
        try_divide(size("links"), pair_count(size("roster"))).alias("density"),
        size("teams").alias("teams"),
        array_max(transform("teams", size)).alias("largest_team"),
    )


def mutual_repos(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return the pairs of repositories that appear in each other's network, with both positions."""
    pairs = _repo_members(graph, k).groupBy(
        least("seed", "name").alias("repo_a"), greatest("seed", "name").alias("repo_b")
    )
    return pairs.agg(
        expr("min(if(seed < name, pos, NULL)) AS pos_in_a"),
        expr("min(if(seed > name, pos, NULL)) AS pos_in_b"),
    ).dropna()


def network_appearances(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return the network count, first-place count and best position for each kind and member name."""
    members = dedupe_candidates(top_candidates(in_neighbors(graph), k))
    return members.groupBy("kind", "name").agg(
        count("*").alias("networks"),
        expr("count_if(pos = 1) AS first_places"),
        F.min("pos").alias("best_pos"),
    )


def second_hop_repos(
    graph: Graph, k: int = NETWORK_SIZE, max_suggestions: int = 10
) -> DataFrame:
    """Rank second-hop repositories outside each seed's network by how many of its members' networks include them.

    Member lists are shuffled as arrays and exploded only after repartitioning by seed. This shuffles
    ``k`` rows per seed instead of ``k * k``, and counting and ranking need no further shuffle.
    """
    members = _repo_members(graph, k)
    member_lists = members.groupBy("seed").agg(collect_list("name").alias("names"))
    second_hop_lists = spread_join(
        members.select("seed", "name"),
        member_lists.withColumnRenamed("seed", "name"),
        "name",
    )
    exclusion_lists = member_lists.selectExpr(
        "seed", "array_append(names, seed) AS names", "true AS own"
    )
    combined = (
        second_hop_lists.selectExpr("seed", "names", "false AS own")
        .unionByName(exclusion_lists)
        .repartition("seed")
    )
    candidate_counts = (
        combined.selectExpr("seed", "own", "explode(names) AS name")
        .groupBy("seed", "name")
        .agg(expr("int(count(*)) AS via_members"), bool_or("own").alias("own"))
    )
    top_suggestions = top_k(
        candidate_counts.filter("NOT own"),
        "seed",
        [desc("via_members"), "name"],
        max_suggestions,
    )
    return top_suggestions.select("seed", "pos", "name", "via_members")


def member_changes(
    graph: Graph, latest_changes: DataFrame, k: int = NETWORK_SIZE
) -> DataFrame:
    """Return the candidate names that are added, removed or reranked per seed by the latest edge changes.

    Only seeds that are the target of a changed edge are ranked.
    """
    targets = seed_vertices(graph, touched_seeds(graph, latest_changes))

    def get_positions(snapshot: Graph, position_column: str) -> DataFrame:
        candidates = dedupe_candidates(
            top_candidates(get_incoming_edges(snapshot, targets), k), drop_seed=False
        )
        return candidates.select(
            *NETWORK_KEY, "name", col("pos").alias(position_column)
        )

    before = get_positions(graph, "old_pos")
    after = get_positions(changed_graph(graph, latest_changes), "new_pos")
    return before.join(after, [*NETWORK_KEY, "name"], "full").filter(
        "NOT old_pos <=> new_pos"
    )


def _connected_components(members: Column, links: Column) -> Column:
    """Compute one small network's connected components by starting from singletons and merging along each link."""

    def merge_components(components: Column, link: Column) -> Column:
        endpoints = array(link["source"], link["target"])
        overlapping = F.filter(
            components, lambda component: arrays_overlap(component, endpoints)
        )
        disjoint = F.filter(
            components, lambda component: ~arrays_overlap(component, endpoints)
        )
        return concat(disjoint, array(flatten(overlapping)))

    singletons = transform(members, lambda name: array(name)).cast(
        "array<array<string>>"
    )
    return aggregate(links, singletons, merge_components)


def _repo_members(graph: Graph, k: int) -> DataFrame:
    return dedupe_candidates(top_candidates(in_neighbors(graph, ["repo"]), k))
