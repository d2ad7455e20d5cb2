"""Developer contribution reports. Vertices are identified by id here, and all developers are included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from repoweave.functions.numbers import is_finite
from repoweave.model import NETWORK_SIZE, Graph
from repoweave.operators.edges import edges_between, positive_edges
from repoweave.operators.skew import with_running_totals, spread_join, top_k

# 0.5, minus a tolerance for floating-point error in the sums.
_BUS_FACTOR_THRESHOLD = 0.499999999


def developer_portfolio(graph: Graph, k: int = NETWORK_SIZE) -> DataFrame:
    """Return each developer's top ``k`` repositories by weight, with their share of the developer's total weight."""
    contributions = _aggregate_contribution_weights(graph, F.max("weight"))
    totals = contributions.groupBy("actor_id").agg(F.sum("weight").alias("total"))
    top_repos = top_k(contributions, "actor_id", [desc("weight"), "repo_id"], k).join(
        totals, "actor_id"
    )
    with_names = spread_join(
        top_repos, graph.repos.selectExpr("id AS repo_id", "repo_name"), "repo_id"
    )
    return with_names.selectExpr(
        "actor_id", "pos", "repo_id", "repo_name", "weight", "weight / total AS share"
    )


def developer_concentration(graph: Graph) -> DataFrame:
    """Measure how concentrated each repository's contributions are among its developers.

    ``concentration`` is the sum of their squared weight shares (the Herfindahl index), and ``bus_factor`` is
    the minimum number of developers that account for half of the total weight.
    """
    contributions = _aggregate_contribution_weights(graph, F.sum("weight"))
    cumulative = with_running_totals(
        contributions, "repo_id", [desc("weight"), "actor_id"], so_far=col("weight")
    )
    totals = cumulative.groupBy("repo_id").agg(F.sum("weight").alias("total"))
    shares = spread_join(cumulative, totals, "repo_id").selectExpr(
        "repo_id", "weight / total AS share", "so_far / total AS held"
    )
    return shares.groupBy("repo_id").agg(
        count("*").alias("developers"),
        F.max("share").alias("top_share"),
        expr("sum(share * share) AS concentration"),
        (count_if(col("held") < _BUS_FACTOR_THRESHOLD) + 1).alias("bus_factor"),
    )


def influence_credit(graph: Graph) -> DataFrame:
    """Allocate each repository's finite influence to its developers by weight, and sum it per developer."""
    contributions = _aggregate_contribution_weights(graph, F.sum("weight"))
    totals = contributions.groupBy("repo_id").agg(F.sum("weight").alias("total"))
    repo_influence = graph.repos.filter(is_finite("influence")).selectExpr(
        "id AS repo_id", "influence"
    )
    developer_credits = (
        spread_join(contributions, totals.join(repo_influence, "repo_id"), "repo_id")
        .groupBy("actor_id")
        .agg(
            count("*").alias("repo_count"),
            expr("sum(influence * (weight / total)) AS credit"),
        )
    )
    developers = graph.actors.withColumnRenamed("id", "actor_id").join(
        developer_credits, "actor_id", "left"
    )
    return developers.fillna(0)


def _aggregate_contribution_weights(graph: Graph, weight_agg: Column) -> DataFrame:
    """Return ``(actor_id, repo_id, weight)``, applying ``weight_agg`` to each pair's positive-weight edges."""
    edges = positive_edges(edges_between(graph, "actor", "repo"))
    return (
        edges.groupBy("src", "dst")
        .agg(weight_agg)
        .toDF("actor_id", "repo_id", "weight")
    )
