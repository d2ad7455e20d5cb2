"""Access by name to graphs published under a shared root folder."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.model import NETWORK_SIZE
from repoweave.operators import pagerank, status
from repoweave.operators.store import NetworkStore
from repoweave.sources.graphs import get_published_folder, read_graph


class NamedGraph:
    """The latest graph version written under a name by ``publish_graph``, with its own network store.

    The store is scoped to that version, so republishing the name starts with an empty store.
    Raises ``FileNotFoundError`` if the name was never published.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str, k: int = NETWORK_SIZE
    ):
        folder = get_published_folder(spark, root, name)
        self.graph = read_graph(spark, folder)
        self.store = NetworkStore(spark, f"{folder}/networks", k)

    def networks(self, network_keys: DataFrame) -> DataFrame:
        """Return the nested networks for the given ``(kind, seed)`` keys, computing only those not yet stored."""
        return self.store.fetch(self.graph, network_keys)

    def pagerank(
        self,
        reset_prob: float = pagerank.RESET_PROB,
        iterations: int = pagerank.ITERATIONS,
    ) -> DataFrame:
        """Run ``weighted_pagerank`` on the graph's edges."""
        return pagerank.weighted_pagerank(self.graph.edges, reset_prob, iterations)

    def status(self) -> DataFrame:
        """Return ``(entry, row_count, nodes, edges)``: each table's row count and each stored network's size."""
        sizes = status.network_sizes(self.store.read()).withColumnRenamed(
            "cache_key", "entry"
        )
        return (
            status.graph_counts(self.graph)
            .toDF("entry", "row_count")
            .unionByName(sizes, allowMissingColumns=True)
        )
