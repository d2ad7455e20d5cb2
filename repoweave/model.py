"""The collaboration graph: repositories, developers and the weighted edges between them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from repoweave.sources.pruning import prune_by_keys

# Vertex labels. Developers are called actors in the tables.
LABELS = ("repo", "actor")

# Maps each kind of network that can be built for a repository to the vertex label of its members.
MEMBER_LABELS = {"repo": "repo", "developer": "actor"}
KINDS = tuple(MEMBER_LABELS)

# Default number of incoming edges shown in a network.
NETWORK_SIZE = 30


@dataclass(frozen=True)
class Graph:
    """A snapshot of the graph.

    ``repos`` is ``(id, repo_name, influence)`` and ``actors`` is ``(id, actor_login)``; ids are unique
    within each and share one id space. ``edges`` is ``(src, dst, weight)``. Ids are never null, and
    nothing else is assumed: names and edges may be duplicated, and edges may reference missing vertices.
    """

    repos: DataFrame
    actors: DataFrame
    edges: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The session that the tables belong to."""
        return self.edges.sparkSession

    def vertices(self, *labels: str) -> DataFrame:
        """Return ``(label, id, name, influence)`` for the given labels, or for all labels by default."""
        return reduce(DataFrame.unionByName, map(self._labelled, labels or LABELS))

    def named(self, *labels: str) -> DataFrame:
        """Return the vertices with a non-null name. Only these can be looked up or shown in a network."""
        return self.vertices(*labels).filter("name IS NOT NULL")

    def with_edges(self, edges: DataFrame) -> "Graph":
        """Return a graph with the same vertices and the given edges."""
        return Graph(self.repos, self.actors, edges)

    def around(self, targets: DataFrame) -> "Graph":
        """Prune the edge scan to the ``dst`` ids in ``targets``. A few non-matching edges may remain."""
        return self.with_edges(prune_by_keys(self.edges, targets.select("dst")))

    def _labelled(self, label: str) -> DataFrame:
        if label == "repo":
            return self.repos.selectExpr(
                "'repo' AS label", "id", "repo_name AS name", "influence"
            )
        if label == "actor":
            return self.actors.selectExpr(
                "'actor' AS label",
                "id",
                "actor_login AS name",
                "double(NULL) AS influence",
            )
        raise ValueError(f"unknown vertex label {label!r}; expected one of {LABELS}")
