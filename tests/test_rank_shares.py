"""Tests that PageRank normalizes edge weights within edge blocks, without a join to per-source weight totals."""

import math

import pytest

from repoweave.operators import pagerank
from tests import brute_force
from tests.compare import assert_rows_equal

HUB_EDGES = [(0, n % 20, 1.0 + n) for n in range(60)]
PARALLEL_EDGES = [
    (n, (n + step) % 40, weight)
    for n in range(1, 40)
    for step, weight in ((1, 1.0), (1, 2.5), (7, 4.0))
]
EDGE_ROWS = HUB_EDGES + PARALLEL_EDGES


def test_parallel_edges_are_counted_for_hubs_and_non_hubs(make_graph):
    scores = pagerank.weighted_pagerank(
        make_graph(edges=[*EDGE_ROWS, (1, 99, None)]).edges, 0.3, 3
    )
    assert_rows_equal(scores, brute_force.pagerank(EDGE_ROWS, 0.3, 3).items())


def test_weights_are_normalized_per_version(make_graph):
    versions = {"old": EDGE_ROWS, "new": [*EDGE_ROWS, (0, 30, 500.0), (5, 30, 9.0)]}
    scores = pagerank.pagerank_by_version(
        {name: make_graph(edges=versions[name]).edges for name in versions}, 0.3, 2
    )
    old_scores, new_scores = (
        brute_force.pagerank(rows, 0.3, 2) for rows in versions.values()
    )
    assert_rows_equal(
        scores,
        [(vertex, old_scores[vertex], new_scores[vertex]) for vertex in old_scores],
    )


def test_converges_to_tolerance_across_blocks(make_graph):
    scores = pagerank.pagerank_to_tolerance(
        make_graph(edges=EDGE_ROWS).edges, tolerance=0.01, reset_prob=0.6
    )
    assert_rows_equal(
        scores, brute_force.pagerank(EDGE_ROWS, 0.6, 100).items(), tolerance=0.01
    )


def test_zero_total_weight_gives_infinite_scores_for_hubs_and_non_hubs(make_graph):
    zero_sum_edges = [(100, 101, 1.0), (100, 102, -1.0)] + [
        (200, 201, 1.0),
        (200, 202, -1.0),
    ] * 20
    scores = pagerank.weighted_pagerank(
        make_graph(edges=EDGE_ROWS + zero_sum_edges).edges, 0.3, 2
    ).filter("id >= 100")
    assert_rows_equal(
        scores,
        [
            (src + n, score)
            for src in (100, 200)
            for n, score in enumerate((1.0, math.inf, -math.inf))
        ],
    )
