"""Jobs that report on influence, owners and developers."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.operators import developers, influence
from repoweave.sources.graphs import read_graph
from repoweave.sources.tables import read_table


def influence_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's global rank and percentile by influence."""
    return influence.influence_ranking(read_table(spark, folder, "repos"))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the influence each repository contributes to each of its out-neighbors."""
    return influence.influence_flows(read_graph(spark, folder))


def owner_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate influence by owner and include each owner's top repository."""
    return influence.owner_influence(read_table(spark, folder, "repos"))


def owner_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the repository graph into an owner-level graph."""
    return influence.owner_graph(read_graph(spark, folder))


def developer_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each developer's top 30 repositories by weight, with their shares of the developer's total weight."""
    return developers.developer_portfolio(read_graph(spark, folder))


def developer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repository's developer concentration and bus factor."""
    return developers.developer_concentration(read_graph(spark, folder))


def developer_influence_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate repository influence to developers by edge weight and sum it per developer."""
    return developers.influence_credit(read_graph(spark, folder))
