"""Size metrics for the graph and its stored networks."""

from functools import reduce

from pyspark.sql import DataFrame

from repoweave.functions.names import cache_key
from repoweave.model import Graph

GRAPH_COUNT_NAMES = ["repo", "actor", "relationship"]
STORE_COUNT_NAMES = ["stored_networks", "stored_nodes", "stored_edges"]


def graph_counts(graph: Graph) -> DataFrame:
    """Return the row count of each of the three graph tables as ``(name, count)``."""
    tables = zip(
        GRAPH_COUNT_NAMES, (graph.repos, graph.actors, graph.edges), strict=True
    )
    counts = (
        table.selectExpr(f"'{name}' AS name", "count(*) AS count")
        for name, table in tables
    )
    return reduce(DataFrame.unionByName, counts)


def pivot_graph_counts(
    counts: DataFrame, names: list[str] = GRAPH_COUNT_NAMES
) -> DataFrame:
    """Pivot ``(name, count)`` rows into a single row. Unlisted names are dropped, and missing ones default to 0."""
    return counts.groupBy().pivot("name", names).sum("count").fillna(0)


def network_sizes(networks: DataFrame) -> DataFrame:
    """Return ``(cache_key, nodes, edges)`` for networks that have node and edge counts, such as stored ones."""
    return networks.select(cache_key("kind", "seed"), "node_count", "edge_count").toDF(
        "cache_key", "nodes", "edges"
    )


def graph_status(graph: Graph, stored_networks: DataFrame | None = None) -> DataFrame:
    """Return one row with the table row counts and the totals for the stored networks.

    Per-network sizes come from ``network_sizes``. That result grows with the store, so it is a
    separate table rather than a map column in this row.
    """
    counts = graph_counts(graph)
    if stored_networks is not None:
        totals = stored_networks.selectExpr(
            "count(*)", "sum(node_count)", "sum(edge_count)"
        ).toDF(*STORE_COUNT_NAMES)
        counts = counts.unionByName(
            totals.unpivot([], STORE_COUNT_NAMES, "name", "count")
        )
    return pivot_graph_counts(counts, GRAPH_COUNT_NAMES + STORE_COUNT_NAMES)
