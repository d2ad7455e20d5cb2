"""Tests that graph searches and other iterative algorithms are correct and scale with the remaining active set."""

import random
from itertools import combinations, pairwise

import pytest
from repoweave.operators.backbone import repo_backbone
from repoweave.operators.betweenness import developer_betweenness
from repoweave.operators.collaboration import core_numbers
from repoweave.operators.loops import GraphLoop
from repoweave.sources.scratch import Trail
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples
from tests.test_structure import actors, repos, with_unit_weights

LOLLIPOP_GRAPH_EDGES = [*combinations(range(100), 2), *pairwise(range(99, 300))]


def test_later_k_core_phases_read_only_remaining_edges(make_graph, watch):
    edges_per_phase = watch(GraphLoop, "__enter__", lambda loop: loop.edges.count())
    cores = core_numbers(
        make_graph(
            actors=actors(range(300)), edges=with_unit_weights(LOLLIPOP_GRAPH_EDGES)
        )
    )
    assert_rows_equal(
        cores.drop("collaborators"),
        [(actor, 99 if actor < 100 else 1) for actor in range(300)],
    )
    assert edges_per_phase[0] > 10_000 and max(edges_per_phase[1:]) <= 600


def test_betweenness_does_not_expand_hubs_for_every_search(make_graph, watch):
    checkpoint_row_counts = watch(
        Trail, "save", lambda checkpoint: checkpoint.rows.count()
    )
    pairs = [
        *pairwise(range(4)),
        *((3 * (leaf % 2), leaf) for leaf in range(4, 20_004)),
    ]
    estimated = dict(
        to_tuples(
            developer_betweenness(
                make_graph(actors=actors(range(20_004)), edges=with_unit_weights(pairs))
            )
        )
    )
    assert [estimated.pop(vertex) for vertex in range(4)] == pytest.approx(
        [0.75, 0.5, 0.5, 0.75], abs=0.03
    )
    assert set(estimated.values()) == {0} and max(checkpoint_row_counts) < 5 * len(
        pairs
    )


def test_betweenness_is_split_between_hub_and_non_hub_paths(make_graph):
    rng = random.Random(1)
    pairs = [
        (hub, neighbour)
        for hub in range(3)
        for neighbour in rng.sample(range(3 + 100 * hub, 250 + 100 * hub), 200)
    ]
    pairs += [rng.sample(range(3, 500), 2) for _ in range(500)] + [(0, 1)]
    exact = brute_force.betweenness(brute_force.neighbours(pairs))
    estimated = dict(
        to_tuples(
            developer_betweenness(
                make_graph(actors=actors(range(500)), edges=with_unit_weights(pairs))
            )
        )
    )
    assert estimated == pytest.approx(exact, abs=0.015)
    assert sum(estimated.values()) == pytest.approx(sum(exact.values()), rel=0.02)
    assert all(estimated[actor] == 0 for actor, value in exact.items() if value == 0)


def test_backbone_of_long_cycle_drops_minimum_weight_edge(make_graph):
    path_edges = [(repo, repo + 1, 2.0 + repo) for repo in range(999)]
    backbone = repo_backbone(
        make_graph(repos(range(1000)), edges=[*path_edges, (999, 0, 1.0)])
    )
    assert_rows_equal(backbone, [(*edge, 0) for edge in path_edges])
