"""Jobs that build each repository's network, either end to end or one pipeline stage at a time."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.model import KINDS, Graph
from repoweave.operators import candidates, networks
from repoweave.operators.lookups import Names
from repoweave.operators.namesakes import DuplicateNameIndex
from repoweave.sources.graphs import read_graph


def repo_network(spark: SparkSession, folder: str, seeds: Names = None) -> DataFrame:
    """Return the top 30 repository in-neighbors and the edges among them for each seed (default: all repositories)."""
    return networks.repo_network(read_graph(spark, folder), seeds).drop("kind")


def developer_network(
    spark: SparkSession, folder: str, seeds: Names = None
) -> DataFrame:
    """Return the top 30 developers and the edges among them for each seed (default: all repositories)."""
    return networks.developer_network(read_graph(spark, folder), seeds).drop("kind")


def collaborator_network(spark: SparkSession, folder: str) -> DataFrame:
    """Return each developer's top 30 collaborators and the edges among them."""
    return networks.collaborator_network(read_graph(spark, folder)).drop("kind")


def repo_network_name_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return repository peer edges as in legacy charts, which omit edges from low-ranked sources with short names."""
    legacy_network_df = networks.repo_network(
        read_graph(spark, folder), name_length_guard=True
    )
    return _as_edges(legacy_network_df.filter("element = 'peer'"))


def network_nest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per repository or developer network, with nested node and edge arrays."""
    return networks.network_nest(networks.build_networks(read_graph(spark, folder)))


def repo_in_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all repository-to-repository edges with the name and influence of both endpoints."""
    neighbors_df = candidates.in_neighbors(read_graph(spark, folder), ["repo"])
    return neighbors_df.select("seed", "name", "influence", "seed_influence", "weight")


def actor_in_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all developer-to-repository edges with the names of both endpoints."""
    return candidates.in_neighbors(read_graph(spark, folder), ["developer"]).select(
        "seed", "name", "weight"
    )


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 incoming edges by weight per repository and kind, flagging those that become nodes."""
    candidates_df = _candidates(read_graph(spark, folder))
    return candidates_df.select(
        "kind", "seed", "pos", "name", "weight", candidates.is_member().alias("is_node")
    )


def dedupe_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each network's members: its candidates deduplicated by name, excluding the seed."""
    members_df = candidates.dedupe_candidates(_candidates(read_graph(spark, folder)))
    return members_df.select("kind", "seed", "pos", "name", "weight")


def later_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate with the lower-ranked candidate names that its peer edges may target."""
    return candidates.get_subsequent_candidates(_candidates(read_graph(spark, folder)))


def name_length_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repository candidates that legacy charts used as peer edge sources."""
    sources_df = candidates.name_length_guard(
        _candidates(read_graph(spark, folder), "repo")
    )
    return sources_df.select("seed", "pos", "name", "weight")


def seed_node(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seed node of each repository network."""
    return _as_nodes(
        networks.seed_node(_candidates(read_graph(spark, folder), "repo"))
    ).drop("kind", "pos")


def neighbor_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member nodes of all repository and developer networks."""
    return _as_nodes(networks.neighbor_nodes(_candidates(read_graph(spark, folder))))


def repo_network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of each repository network."""
    return _as_nodes(
        networks.network_nodes(_candidates(read_graph(spark, folder), "repo"))
    ).drop("kind")


def spoke_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges from each seed repository to the members of its network."""
    return _as_edges(
        networks.spoke_edges(_candidates(read_graph(spark, folder), "repo"))
    )


def repo_peer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges among the candidates of each repository network."""
    graph = read_graph(spark, folder)
    return _as_edges(networks.peer_edges(graph, *_candidates_by_key(graph, "repo")))


def actor_peer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges among the candidates of each developer network."""
    graph = read_graph(spark, folder)
    return _as_edges(
        networks.peer_edges(graph, *_candidates_by_key(graph, "developer"))
    )


def repo_network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spoke and peer edges of each repository network."""
    graph = read_graph(spark, folder)
    return _as_edges(networks.network_edges(graph, *_candidates_by_key(graph, "repo")))


def _candidates(graph: Graph, *kinds: str) -> DataFrame:
    return candidates.top_candidates(candidates.in_neighbors(graph, kinds or KINDS))


def _candidates_by_key(
    graph: Graph, kind: str
) -> tuple[DataFrame, list[str], DuplicateNameIndex]:
    name_index = DuplicateNameIndex(graph, [kind], of_seeds=True)
    neighbors_df = candidates.in_neighbors(
        graph, [kind], keys=name_index.with_seed_keys
    )
    return candidates.top_candidates(neighbors_df), [kind], name_index


def _as_nodes(elements_df: DataFrame) -> DataFrame:
    return elements_df.selectExpr("kind", "seed", "pos", "source AS name", "value")


def _as_edges(elements_df: DataFrame) -> DataFrame:
    return elements_df.selectExpr("seed", "pos", "source", "target", "value AS weight")
