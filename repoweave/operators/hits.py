"""HITS hub and authority scores (Kleinberg, 1999) on the bipartite developer-repository graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from repoweave.model import Graph
from repoweave.operators.edges import edges_between, positive_edges
from repoweave.operators.loops import STEPS_PER_JOB, GraphLoop, Step, by_target
from repoweave.operators.pagerank import validate_iterations
from repoweave.sources.scratch import materialize, materialize_with_metrics

_ITERATIONS_PER_JOB = STEPS_PER_JOB // 2


def compute_hits_scores(graph: Graph, iterations: int = 20) -> DataFrame:
    """Return HITS scores as ``(label, id, score)``, normalized to sum to 1 per label.

    Developer scores start at 1. Each iteration sets a repository's score to the weighted sum of its
    developers' scores, then does the reverse. Both updates are linear, so normalization is deferred
    to the end of each job; dividing the weights by their maximum prevents overflow until then.
    """
    validate_iterations(iterations)
    contribution_edges = materialize_with_metrics(
        positive_edges(edges_between(graph, "actor", "repo")), heaviest=F.max("weight")
    )
    weight = F.sum(col("weight") / lit(contribution_edges.measures["heaviest"])).alias(
        "weight"
    )

    with GraphLoop(contribution_edges.rows.groupBy("src", "dst").agg(weight)) as loop:

        def score_repos(actor_scores: DataFrame) -> DataFrame:
            return by_target(loop.along(actor_scores)).agg(
                expr("sum(weight * score) AS score")
            )

        def score_actors(repo_scores: DataFrame) -> DataFrame:
            return by_target(loop.along(repo_scores, reverse=True)).agg(
                expr("sum(weight * score) AS score")
            )

        def run_iteration(actor_scores: DataFrame) -> DataFrame:
            return score_actors(score_repos(actor_scores))

        actor_scores = loop.edges.selectExpr("src AS id", "1D AS score").distinct()
        for remaining in range(iterations - 1, 0, -_ITERATIONS_PER_JOB):
            actor_scores = _advance_and_normalize(
                loop, actor_scores, run_iteration, min(remaining, _ITERATIONS_PER_JOB)
            )
        repo_scores = materialize(
            _advance_and_normalize(loop, actor_scores, score_repos, 1)
        )
        actor_scores = _advance_and_normalize(loop, repo_scores, score_actors, 1)
    return repo_scores.selectExpr("'repo' AS label", "*").unionByName(
        actor_scores.selectExpr("'actor' AS label", "*")
    )


def _advance_and_normalize(
    loop: GraphLoop, scores: DataFrame, step: Step, num_steps: int
) -> DataFrame:
    scores, metrics = loop.advance(scores, step, num_steps, total=F.sum("score"))
    return scores.withColumn("score", col("score") / lit(metrics["total"]))
