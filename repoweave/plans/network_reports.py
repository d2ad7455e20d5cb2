"""Jobs that compute reports across all networks."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.operators import network_reports
from repoweave.operators.changes import last_edge_changes
from repoweave.sources.graphs import read_graph
from repoweave.sources.tables import read_table


def induced_peer_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return all edges among each network's candidates, including those omitted from the chart."""
    return network_reports.induced_peer_edges(read_graph(spark, folder))


def network_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each network's share of incoming edge weight and the number of tied edges excluded at the cutoff."""
    return network_reports.network_coverage(read_graph(spark, folder))


def developer_network_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute edge density and connected components among each repository's top developers."""
    return network_reports.developer_cohesion(read_graph(spark, folder))


def mutual_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of repositories that appear in each other's networks."""
    return network_reports.mutual_repos(read_graph(spark, folder))


def network_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Count the networks each repository or developer appears in and report its best rank."""
    return network_reports.network_appearances(read_graph(spark, folder))


def second_hop_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's top 10 two-hop neighbors outside its own network."""
    return network_reports.second_hop_repos(read_graph(spark, folder))


def network_member_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report additions, removals and rank changes in each repository's top 30 after applying the edge change log."""
    latest_changes_df = last_edge_changes(
        read_table(spark, folder, "relationship_changes")
    )
    return network_reports.member_changes(read_graph(spark, folder), latest_changes_df)
