"""Tests that k-core decomposition shuffles only incremental updates in each iteration."""

import random
from itertools import combinations, pairwise

from repoweave.operators.collaboration import core_numbers
from repoweave.operators.loops import GraphLoop
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.test_structure import actors, with_unit_weights


def test_iterations_skip_vertices_without_neighbour_updates(make_graph, watch):
    row_counts = watch(GraphLoop, "advance", lambda checkpoint: checkpoint.rows.count())
    ring = [*pairwise(range(200)), (199, 0)]
    chain = pairwise(range(200, 220))
    cores_df = core_numbers(
        make_graph(actors=actors(range(220)), edges=with_unit_weights([*ring, *chain]))
    )
    assert_rows_equal(
        cores_df.drop("collaborators"),
        [(actor, 2 if actor < 200 else 1) for actor in range(220)],
    )
    assert row_counts[0] == 220 and max(row_counts[1:]) <= 20


def test_combining_hub_messages_preserves_core_numbers(make_graph, watch):
    skew_flags = watch(GraphLoop, "is_crowd", bool)
    rng = random.Random(3)
    pairs = [*((0, leaf) for leaf in range(1, 30_000)), *combinations(range(8), 2)]
    pairs += [rng.sample(range(1, 100), 2) for _ in range(200)]
    graph = make_graph(actors=actors(range(30_000)), edges=with_unit_weights(pairs))
    subgraph_cores = brute_force.core_numbers(
        brute_force.neighbours(pair for pair in pairs if max(pair) < 100)
    )
    assert_rows_equal(
        core_numbers(graph).drop("collaborators"),
        (dict.fromkeys(range(30_000), 1) | subgraph_cores).items(),
    )
    assert skew_flags[0] == (graph.spark.sparkContext.defaultParallelism > 3)
