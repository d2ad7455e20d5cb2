"""Build repository and developer networks for one seed, or for all seeds in a single query plan.

Networks are flat tables ``(kind, seed, element, pos, source, target, value)``. The element types are:

* ``node``: ``source`` is the name and ``value`` the influence (repositories) or edge weight (developers).
* ``spoke``: links a seed repository to a member. ``value`` is the weight of the member's edge *into* the seed.
* ``peer``: a stored edge from a candidate to a lower-ranked one. Edges in the opposite direction are excluded.

A seed without candidates has no network and produces no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from repoweave.functions.numbers import finite_or_null
from repoweave.model import KINDS, NETWORK_SIZE, Graph
from repoweave.operators import candidates as ranking
from repoweave.operators.candidates import BY_SEED, NETWORK_KEY
from repoweave.operators.lookups import Names
from repoweave.operators.namesakes import DuplicateNameIndex
from repoweave.operators.overlaps import approx_join_edges_by_target_ids
from repoweave.operators.skew import collapse_frequent_duplicates, build_join_prefilter
from repoweave.sources.scratch import materialize

# Error message returned when a requested network does not exist.
NO_NETWORK = "No valid data"

# Removes false positives from ``_find_peer_edges``: the edge must end at a candidate ranked after ``peer_pos``.
_IS_PEER = "array_contains(slice(keys, peer_pos + 1, size(keys)), dst)"


def repo_network(
    graph: Graph,
    seeds: Names = None,
    k: int = NETWORK_SIZE,
    name_length_guard: bool = False,
) -> DataFrame:
    """Return each seed repository, its top ``k`` incoming repositories by weight, and the edges among them."""
    return build_networks(graph, ["repo"], seeds, k, name_length_guard, by_name=False)


def developer_network(
    graph: Graph, seeds: Names = None, k: int = NETWORK_SIZE
) -> DataFrame:
    """Return the top ``k`` developers of each seed repository by weight, and the edges among them."""
    return build_networks(graph, ["developer"], seeds, k, by_name=False)


def collaborator_network(
    graph: Graph, logins: Names = None, k: int = NETWORK_SIZE
) -> DataFrame:
    """Return the top ``k`` collaborators of each login by weight, and the edges among them."""
    return _build_network_elements(
        *_candidates_and_edges(graph, ["developer"], logins, k, seed_label="actor")
    )


def build_networks(
    graph: Graph,
    kinds: Sequence[str] = KINDS,
    seeds: Names = None,
    k: int = NETWORK_SIZE,
    name_length_guard: bool = False,
    by_name: bool = True,
) -> DataFrame:
    """Build networks of several kinds at once. ``seeds`` may be a DataFrame of ``(kind, seed)``.

    With ``by_name``, networks are partitioned by seed name, so they can be nested and joined to requests without
    another shuffle. Otherwise they are partitioned by seed key, which gives the same rows and shuffles far less data.
    """
    if by_name:
        return _build_network_elements(
            *_candidates_and_edges(graph, kinds, seeds, k), name_length_guard
        )
    seed_vertices = ranking.seed_vertices(graph, seeds)
    return _build_network_elements(
        *_keyed_candidates_and_edges(graph, kinds, seed_vertices, k, seeds is not None),
        name_length_guard,
        seed_vertices,
        kinds,
    )


def build_networks_from_candidates(
    graph: Graph, candidates: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Build networks from the ``written_candidates`` output for a subset of seeds."""
    return _build_network_elements(*_keyed(graph, candidates, kinds, chosen=True))


def network_counts(
    graph: Graph,
    kinds: Sequence[str] = KINDS,
    seeds: Names = None,
    k: int = NETWORK_SIZE,
) -> DataFrame:
    """Return ``(kind, seed, node_count, edge_count)`` for the networks of ``build_networks``, using only keys.

    Edges with many duplicates are pre-aggregated into counts.
    """
    seed_vertices = ranking.seed_vertices(graph, seeds)
    candidates, edges = _keyed_candidates_and_edges(
        graph, kinds, seed_vertices, k, seeds is not None
    )
    member_counts = (
        _use_keys_as_names(candidates)
        .groupBy(*BY_SEED, "keys")
        .agg(count_if(ranking.is_member()).alias("members"))
    )
    peers = _find_peer_edges(
        candidates, collapse_frequent_duplicates(edges.drop("weight"))
    )
    joined = member_counts.join(
        peers.selectExpr(*BY_SEED, "pos AS peer_pos", "dst", "count").hint("merge"),
        BY_SEED,
        "left",
    )
    counts = joined.groupBy(*NETWORK_KEY).agg(
        expr("int(max(members) + if(kind = 'repo', 1, 0)) AS node_count"),
        expr(
            f"int(if(kind = 'repo', max(members), 0) + sum(if({_IS_PEER}, count, 0))) AS edge_count"
        ),
    )
    return ranking.with_seed_names(counts, seed_vertices, kinds)


def seed_node(candidates: DataFrame) -> DataFrame:
    """Return each seed repository's node at position 0. For duplicate names, the top-weighted edge sets the value."""
    return _explode_elements(candidates, _seed_node_struct())


def neighbor_nodes(candidates: DataFrame) -> DataFrame:
    """Return one node per member."""
    return _explode_elements(candidates, _neighbor_node_struct())


def network_nodes(candidates: DataFrame) -> DataFrame:
    """Return all seed and neighbor nodes without computing edges."""
    return _explode_elements(candidates, _seed_node_struct(), _neighbor_node_struct())


def spoke_edges(candidates: DataFrame) -> DataFrame:
    """Return one spoke edge per member of a repository network."""
    return _explode_elements(candidates, _spoke_edge_struct())


def peer_edges(
    graph: Graph,
    candidates: DataFrame,
    kinds: Sequence[str] = KINDS,
    namesakes: DuplicateNameIndex | None = None,
) -> DataFrame:
    """Return one row per candidate (including duplicates) and stored edge from its name to a lower-ranked one's.

    If the candidates were ranked by seed key, pass the index that assigned those keys as ``namesakes``.
    """
    keyed_candidates, edges = _keyed(
        graph, ranking.expand_candidate_lists(candidates), kinds, namesakes=namesakes
    )
    joined = _join_peer_edges(
        keyed_candidates, _find_peer_edges(keyed_candidates.filter("given"), edges)
    )
    return _explode_elements(
        _resolve_seed_names(graph, joined, kinds) if namesakes else joined,
        _peer_edge_struct(),
    )


def network_edges(
    graph: Graph,
    candidates: DataFrame,
    kinds: Sequence[str] = KINDS,
    namesakes: DuplicateNameIndex | None = None,
) -> DataFrame:
    """Return all spoke and peer edges without nodes. Takes the same arguments as ``peer_edges``."""
    spokes = spoke_edges(
        _resolve_seed_names(graph, candidates, kinds) if namesakes else candidates
    )
    return spokes.unionByName(peer_edges(graph, candidates, kinds, namesakes))


def network_nest(networks: DataFrame) -> DataFrame:
    """Aggregate each network into one nested row ``(kind, seed, nodes, edges, node_count, edge_count)`` for charting.

    Nodes are sorted by rank. Edges list spokes before peers, each sorted by rank, target and weight.
    """
    node_expr = (
        "if(element = 'node', struct(pos, struct(source AS name, value) AS item), NULL)"
    )
    edge_expr = "if(element = 'node', NULL, struct(element = 'peer', pos, struct(source, target, value AS weight) AS item))"
    nested = ranking.group_by_network(networks).agg(
        expr(f"sort_array(collect_list({node_expr})).item AS nodes"),
        expr(f"sort_array(collect_list({edge_expr})).item AS edges"),
    )
    return nested.selectExpr(
        *NETWORK_KEY,
        "nodes",
        "edges",
        "size(nodes) AS node_count",
        "size(edges) AS edge_count",
    )


def network_json(nested: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(kind, seed, node_count, edge_count, json)`` for each distinct ``(kind, seed)`` in ``requests``.

    The document is ``{"nodes": [...], "edges": [...]}`` as single-line ASCII, or an error document if
    the network does not exist. JSON does not support NaN or infinity, so those are serialized as null.
    """
    chart = struct(
        transform(
            "nodes", lambda node: node.withField("value", finite_or_null(node["value"]))
        ).alias("nodes"),
        transform(
            "edges",
            lambda edge: edge.withField("weight", finite_or_null(edge["weight"])),
        ).alias("edges"),
    )
    chart_json = to_json(
        chart,
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )
    error_json = to_json(struct(lit(NO_NETWORK).alias("error")))
    # A shuffle hash join reuses the partitioning of the networks, so they are not shuffled or sorted again.
    joined = (
        requests.select(*BY_SEED)
        .distinct()
        .hint("shuffle_hash")
        .join(nested, BY_SEED, "left")
    )
    return joined.select(
        *NETWORK_KEY,
        zeroifnull("node_count").alias("node_count"),
        zeroifnull("edge_count").alias("edge_count"),
        when(col("nodes").isNull(), error_json).otherwise(chart_json).alias("json"),
    )


def _candidates_and_edges(
    graph: Graph, kinds: Sequence[str], seeds: Names, k: int, seed_label: str = "repo"
) -> tuple[DataFrame, DataFrame]:
    """Return the seeds' keyed candidates (see ``_keyed``) and a superset of the edges among them."""
    neighbors = ranking.in_neighbors(graph, kinds, seeds, seed_label)
    if seed_label == "actor":
        neighbors = neighbors.filter("name <> seed")
    if seeds is None:
        return _keyed(graph, ranking.top_candidates(neighbors, k), kinds)
    return _keyed(graph, ranking.written_candidates(neighbors, k), kinds, chosen=True)


def _keyed_candidates_and_edges(
    graph: Graph, kinds: Sequence[str], seed_vertices: DataFrame, k: int, chosen: bool
) -> tuple[DataFrame, DataFrame]:
    """Like ``_candidates_and_edges``, but take ``seed_vertices`` and identify each seed by key instead of name."""
    name_index = DuplicateNameIndex(graph, kinds, of_seeds=True)
    neighbors = ranking.get_incoming_edges(
        graph.around(seed_vertices) if chosen else graph,
        seed_vertices,
        kinds,
        name_index.with_seed_keys,
    )
    rank_fn = ranking.written_candidates if chosen else ranking.top_candidates
    return _keyed(graph, rank_fn(neighbors, k), kinds, chosen, name_index)


def _resolve_seed_names(graph: Graph, df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return ranking.with_seed_names(df, ranking.seed_vertices(graph), kinds)


def _keyed(
    graph: Graph,
    candidates: DataFrame,
    kinds: Sequence[str],
    chosen: bool = False,
    namesakes: DuplicateNameIndex | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``key`` and the list-wide ``keys`` to complete candidate lists; return them with the edges between keys.

    Most edges between different kinds are filtered out at scan time. When ``chosen`` is set (the candidates belong
    to a subset of seeds), most edges that touch a non-candidate vertex are filtered out too.
    """
    namesakes = namesakes or DuplicateNameIndex(graph, kinds)
    keyed_candidates = namesakes.with_keys(
        candidates.withColumn("id", expr("ids[pos - 1]")).drop("names", "ids")
    ).drop("id")
    members = ranking.member_vertices(graph, kinds).select("kind", "id")
    if chosen:
        members = materialize(keyed_candidates.select("kind", "key").distinct())
        graph = graph.around(
            materialize(namesakes.bearers(members.select("key")).toDF("dst"))
        )
    prefilter = build_join_prefilter(members)
    edges = prefilter(
        prefilter(namesakes.pooled(graph.edges), "only_for", "src"), "only_for", "dst"
    )
    return (
        ranking.with_candidate_arrays(keyed_candidates, names="name", keys="key"),
        edges,
    )


def _build_network_elements(
    candidates: DataFrame,
    edges: DataFrame,
    name_length_guard: bool = False,
    seed_vertices: DataFrame | None = None,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Build all nodes, spokes and peers. If ``seed_vertices`` is given, use it to resolve seed keys to names."""
    sources = ranking.name_length_guard(candidates) if name_length_guard else candidates
    joined = _join_peer_edges(candidates, _find_peer_edges(sources, edges))
    per_candidate_elements = (
        when(expr("again IS NOT TRUE"), element)
        for element in (
            _seed_node_struct(),
            _neighbor_node_struct(),
            _spoke_edge_struct(),
        )
    )
    return _explode_elements(
        (
            joined
            if seed_vertices is None
            else ranking.with_seed_names(joined, seed_vertices, kinds)
        ),
        _peer_edge_struct(),
        *per_candidate_elements,
    )


def _use_keys_as_names(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns({"name": col("key"), "names": col("keys")})


def _find_peer_edges(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(kind, seed, pos, dst, ...)`` for edges from each candidate to the key ``dst`` of a lower-ranked one.

    The join is approximate, so filter the result with ``_IS_PEER`` to remove false positives.
    """
    target_lists = ranking.get_subsequent_candidates(_use_keys_as_names(candidates))
    return approx_join_edges_by_target_ids(
        target_lists.withColumnRenamed("source", "src"), edges
    ).filter("only_for = kind")


def _join_peer_edges(candidates: DataFrame, peers: DataFrame) -> DataFrame:
    """Left join candidates to their peer edges and resolve target names within each network's partition."""
    is_repeated_pos = lag("pos").over(
        Window.partitionBy(*BY_SEED).orderBy("pos")
    ) == col("pos")
    flagged_peers = peers.select(*BY_SEED, "pos", "dst", "weight", is_repeated_pos)
    flagged_peers = flagged_peers.toDF(
        "peer_seed", "peer_kind", "peer_pos", "dst", "value", "again"
    )
    # Compare positions by subtraction to keep them out of the join keys and avoid reshuffling the candidates.
    join_condition = expr(
        "seed = peer_seed AND kind = peer_kind AND pos - peer_pos = 0"
    )
    # Use get(): a candidate without peers has a null position, on which a subscript would fail.
    target = expr("get(names, int(array_position(keys, dst)) - 1)")
    return candidates.join(
        flagged_peers.hint("merge"), join_condition, "left"
    ).withColumn("target", target)


def _peer_edge_struct() -> Column:
    peer = _element_struct(
        "peer", pos=col("pos"), source="name", target="target", value=col("value")
    )
    return when(expr(_IS_PEER), peer)


def _seed_node_struct() -> Column:
    node = _element_struct(
        "node", pos=lit(0), source="seed", target=None, value=col("seed_influence")
    )
    return when(expr("kind = 'repo' AND pos = 1"), node)


def _neighbor_node_struct() -> Column:
    value = expr("if(kind = 'repo', influence, weight)")
    return when(
        ranking.is_member(),
        _element_struct(
            "node", pos=col("pos"), source="name", target=None, value=value
        ),
    )


def _spoke_edge_struct() -> Column:
    spoke = _element_struct(
        "spoke", pos=col("pos"), source="seed", target="name", value=col("weight")
    )
    return when(expr("kind = 'repo'") & ranking.is_member(), spoke)


def _element_struct(
    element_type: str, pos: Column, source: str, target: str | None, value: Column
) -> Column:
    return struct(
        lit(element_type).alias("element"),
        pos.alias("pos"),
        col(source).alias("source"),
        (col(target) if target else lit(None).cast("string")).alias("target"),
        value.alias("value"),
    )


def _explode_elements(candidates: DataFrame, *elements: Column) -> DataFrame:
    """Explode each candidate's element structs into rows in one pass; a union would need one pass per element."""
    return candidates.select(*NETWORK_KEY, inline(array(*elements))).filter(
        "element IS NOT NULL"
    )
