"""Tests for approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from repoweave.llm.neighbours import build_index
from repoweave.llm.pruned_graph import NO_EDGE, beam_search, build_graph, robust_prune
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING"


def test_robust_prune_drops_occluded_candidates_unless_alpha_is_relaxed():
    angles = np.radians([0, 10, 40, -60])
    points = np.column_stack((np.cos(angles), np.sin(angles)))
    candidates = np.array([[3, 2, NO_EDGE, 1]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha=1.0).tolist() == [
        [1, 3, NO_EDGE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, alpha=1.5).tolist() == [
        [1, 2, 3]
    ]


def test_all_nodes_are_reachable_and_beam_search_expands_few_nodes():
    points = np.random.default_rng(0).normal(size=(3000, 16)).astype(np.float32)
    graph = build_graph(points, degree=12, beam=24, alpha=1.2)
    adjacency = {
        node: set(edges) for node, edges in enumerate(graph.edges.tolist())
    } | {NO_EDGE: set(graph.entries)}
    assert len(brute_force.reachable(adjacency, NO_EDGE)) == 3001
    assert beam_search(graph, points, points[:50], 24)[1].shape[1] < 100


@pytest.mark.parametrize(
    "shape", ["directions", "unequal norms", "a third in one cluster"]
)
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    if shape == "a third in one cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal norms":
        vectors *= rng.lognormal(0, 0.7, (6000, 1))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": list(vectors)})
    )
    index = build_index(vectors_df, shard_rows=2500)
    rows = sorted(
        to_tuples(
            index.search(
                vectors_df.filter("vec_id % 20 = 0"),
                20,
                skip_own_id=True,
                block_rows=200,
            )
        )
    )

    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    exact = {
        (20 * query, neighbour)
        for query, top_k in enumerate(np.argsort(-dot_products)[:, :20])
        for neighbour in top_k
    }
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, 6000, 20) for rank in range(1, 21)
    ]
    assert (
        np.mean([(query, neighbour) in exact for query, _, neighbour, _ in rows])
        >= 0.95
    )
    assert [row[3] for row in rows] == pytest.approx(
        [dot_products[query // 20, neighbour] for query, _, neighbour, _ in rows]
    )


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1.0, 2.0]),
        (None, [9.0, 9.0]),
        (2, [1.0] * 3),
        (3, [2.0] * 3),
    ]
    rows += [
        *enumerate(invalid_vectors, start=4),
        (10, [5.0]),
        *((vec_id, [3.0, 1.0]) for vec_id in range(100, 400)),
    ]
    vectors_df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert_rows_equal(
        build_index(vectors_df, shard_rows=100).search(
            vectors_df.filter("vec_id <= 100"), 2, skip_own_id=True
        ),
        [
            *[(0, 1, 100, 3.0), (0, 2, 101, 3.0), (1, 1, 0, -1.0), (1, 2, 100, -1.0)],
            *[(2, 1, 3, 6.0), (3, 1, 2, 6.0), (100, 1, 101, 10.0), (100, 2, 102, 10.0)],
        ],
    )
    assert build_index(empty_df).search(vectors_df, 2).collect() == []
