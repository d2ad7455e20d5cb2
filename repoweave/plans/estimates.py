"""Approximate jobs that accept a bounded error in exchange for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.operators import betweenness, sketches
from repoweave.sources.graphs import read_graph
from repoweave.sources.tables import read_table


def approx_owner_developers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct developers across each owner's repositories."""
    return sketches.estimate_developers_per_owner(read_graph(spark, folder))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weight quantiles for each edge kind, for scaling charts and choosing thresholds."""
    return sketches.estimate_weight_quantiles(read_graph(spark, folder))


def approx_heavy_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: the few vertices that account for a large share of all edges."""
    return sketches.find_heavy_hitters(read_table(spark, folder, "relationships"))


def approx_two_hop_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertices that can reach each repository within two hops."""
    return sketches.estimate_two_hop_audience(read_graph(spark, folder))


def approx_developer_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate betweenness centrality to find developers who connect otherwise distant groups of collaborators."""
    return betweenness.developer_betweenness(read_graph(spark, folder))
