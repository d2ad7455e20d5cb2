"""Weighted PageRank.

Every edge endpoint starts with score 1. In each iteration a vertex distributes its score over its outgoing
edges in proportion to their weights, and a vertex with incoming edges is updated to

    reset_prob + (1 - reset_prob) * (the sum of its incoming contributions).

A vertex without incoming edges stays at 1. Scores are not normalised, and those of sinks are not redistributed.
Edges are used as is, including duplicates, self-loops, and zero or negative weights. Weights that sum to zero
produce NaN or infinity, which propagates downstream. Rows with a null weight are ignored.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, signum, zeroifnull

from repoweave.functions.numbers import ieee_divide
from repoweave.operators.blocks import BlockLoop, Update
from repoweave.operators.edges import positive_edges, vertices_from_edges
from repoweave.operators.loops import STEPS_PER_JOB, by_target
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import Trail, materialize, releases_scratch

RESET_PROB = 0.15
ITERATIONS = 200

# A smaller tolerance might never be reached because of floating-point summation error.
_MIN_TOLERANCE = 1e-10

_EDGE = ("src", "dst", "weight")


def weighted_pagerank(
    edges: DataFrame, reset_prob: float = RESET_PROB, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, pagerank)`` after exactly ``iterations`` iterations."""
    validate_iterations(iterations)
    with PageRankLoop(edges, reset_prob) as loop:
        return loop.iterate(iterations)


def pagerank_by_version(
    edges_by_version: Mapping[str, DataFrame],
    reset_prob: float = RESET_PROB,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``id`` and a ``<name>_pagerank`` column per version, null where the id has no edges in that version.

    Versions are processed sequentially, so only one version's edges are on disk at a time.
    """
    version_scores = (
        weighted_pagerank(edges, reset_prob, iterations)
        for edges in edges_by_version.values()
    )
    all_scores = reduce(
        DataFrame.union,
        (scores.withColumn("graph", lit(i)) for i, scores in enumerate(version_scores)),
    )
    score_cols = (
        expr(f"max(if(graph = {i}, pagerank, NULL)) AS `{name}_pagerank`")
        for i, name in enumerate(edges_by_version)
    )
    return all_scores.groupBy("id").agg(*score_cols)


@releases_scratch
def pagerank_to_tolerance(
    edges: DataFrame, tolerance: float, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Run PageRank over the positive edges until every score is within a relative ``tolerance`` of its limit.

    Starting from 0, a block of iterations maps scores x to ``first + M x``, where ``first`` is the
    result of the first block and M is non-negative. The limit is the sum of ``M^k first``, and the
    remaining error is the sum of ``M^k delta``, where ``delta`` is a block's increase. So once no score
    increases by more than ``tolerance * first``, the relative error is at most ``tolerance`` for any graph size.
    """
    if not (_MIN_TOLERANCE <= tolerance < 1 and 0 < reset_prob <= 1):
        raise ValueError(
            f"the tolerance must lie in [{_MIN_TOLERANCE}, 1) and the reset probability in (0, 1]"
        )
    with PageRankLoop(positive_edges(edges), reset_prob) as loop:
        return loop.converge(tolerance)


def personalized_pagerank(
    edges: DataFrame,
    demand: DataFrame,
    reset_prob: float = RESET_PROB,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return ``(id, demand, score)`` from PageRank over the positive edges, restarting in proportion to demand.

    ``demand`` is the personalization vector ``(id, demand)``, with missing ids defaulting to 0. Scores are
    initialised to the demand, and a vertex unreachable from any vertex with demand scores 0.
    """
    validate_iterations(iterations)
    demand = materialize(demand)
    initial_state = demand.selectExpr(
        "id", "array(double(coalesce(demand, 0))) AS values"
    )

    def update_scores(
        incoming_sum: np.ndarray, _has_incoming: np.ndarray, personalization: np.ndarray
    ) -> np.ndarray:
        return reset_prob * personalization + (1 - reset_prob) * incoming_sum

    with BlockLoop([positive_edges(edges).select(*_EDGE)], as_shares=True) as loop:
        final_state = loop.run(
            update_scores, iterations, initial_state, based=True
        ).selectExpr("id", "values[0] AS score")
        scores = Trail(edges.sparkSession).save(final_state).rows
    return scores.join(demand, "id", "left").select(
        "id", zeroifnull("demand").alias("demand"), "score"
    )


def out_weight(edges: DataFrame) -> DataFrame:
    """Return ``(id, out_weight)``, the total outgoing edge weight of each source."""
    return weighted_edges(edges).groupBy("src").sum("weight").toDF("id", "out_weight")


def compute_transition_weights(
    edges: DataFrame, source_values: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Return ``(src, dst, share)``, where ``share`` is the fraction of the source's score sent along the edge.

    Parallel edges with the same sign are merged. Those with different signs are not, because an infinite
    score or a zero total turns them into opposite infinities, whose sum is NaN.

    ``source_values`` ``(id, ...)`` is joined to the sources with join type ``how``, without an extra edge shuffle.
    """
    grouped_edges = weighted_edges(edges).groupBy(
        "src", "dst", signum("weight").alias("sign")
    )
    merged_edges = grouped_edges.agg(F.sum("weight").alias("weight")).drop("sign")
    sources = (
        out_weight(merged_edges)
        if source_values is None
        else out_weight(merged_edges).join(source_values, "id", how)
    )
    edges_with_totals = spread_join(
        merged_edges, sources.withColumnRenamed("id", "src"), "src"
    )
    return edges_with_totals.withColumn(
        "share", ieee_divide("weight", "out_weight")
    ).drop("weight", "out_weight")


def init_pagerank(edges: DataFrame) -> DataFrame:
    """Return the initial state ``(id, out_weight, pagerank)``."""
    vertices = vertices_from_edges(weighted_edges(edges)).join(
        out_weight(edges), "id", "left"
    )
    return vertices.selectExpr(
        "id", "coalesce(out_weight, 0D) AS out_weight", "1D AS pagerank"
    )


def pagerank_contributions(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``(src, dst, share, contribution)`` per edge for the given ``(id, pagerank)`` scores."""
    scored_edges = compute_transition_weights(edges, scores.select("id", "pagerank"))
    return scored_edges.selectExpr(
        "src", "dst", "share", "share * pagerank AS contribution"
    )


def pagerank_step(
    edges: DataFrame, state: DataFrame, reset_prob: float = RESET_PROB
) -> DataFrame:
    """Lazily apply one iteration to any ``(id, pagerank, ...)`` state. Use ``weighted_pagerank`` to run many."""
    new_scores = by_target(pagerank_contributions(edges, state)).agg(
        _apply_damping(F.sum("contribution"), reset_prob).alias("_new")
    )
    return (
        state.join(new_scores, "id", "left")
        .withColumn("pagerank", coalesce("_new", "pagerank"))
        .drop("_new")
    )


class PageRankLoop(BlockLoop):
    """Runs PageRank iterations over the edges of a graph. Each result replaces the previous one."""

    def __init__(self, edges: DataFrame, reset_prob: float):
        super().__init__([weighted_edges(edges).select(*_EDGE)], as_shares=True)
        self._damp = _make_damping_update(reset_prob)
        self._scores = Trail(edges.sparkSession)

    def iterate(self, iterations: int, scores: DataFrame | None = None) -> DataFrame:
        """Return ``(id, pagerank)`` after ``iterations`` iterations from ``scores``. Missing scores default to 1."""
        initial_state = (
            None
            if scores is None
            else scores.selectExpr("id", "array(coalesce(pagerank, 1D)) AS values")
        )
        return self._saved(self.run(self._damp, iterations, initial_state, default=1.0))

    def converge(self, tolerance: float) -> DataFrame:
        """Iterate from 0 until convergence and return ``(id, pagerank)``.

        Stops once no score increases by more than ``tolerance`` times its value after the first block.
        """

        def exceeds_tolerance(
            first: np.ndarray, previous: np.ndarray, current: np.ndarray
        ) -> np.ndarray:
            return current - previous > tolerance * first

        return self._saved(
            self.settle(
                self._damp,
                STEPS_PER_JOB,
                lambda has_incoming: np.where(has_incoming, 0.0, 1.0),
                exceeds_tolerance,
            )
        )

    def _saved(self, final_state: DataFrame) -> DataFrame:
        return self._scores.save(
            final_state.selectExpr("id", "values[0] AS pagerank")
        ).rows


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null weight, which PageRank does not treat as edges."""
    return edges.filter("weight IS NOT NULL")


def validate_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if ``iterations`` is less than 1."""
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")


def _make_damping_update(reset_prob: float) -> Update:
    return lambda incoming_sum, has_incoming, _base: np.where(
        has_incoming, reset_prob + (1 - reset_prob) * incoming_sum, 1.0
    )


def _apply_damping(incoming_sum: Column, reset_prob: float) -> Column:
    return reset_prob + (1 - reset_prob) * incoming_sum
