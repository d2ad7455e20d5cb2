"""Tests for graph algorithms on worst-case topologies: long paths, cycles, stars and duplicate neighbour sets."""

import math
import random
from itertools import combinations, pairwise

import pytest
from repoweave.operators.betweenness import developer_betweenness
from repoweave.operators.similarity import similar_repos
from repoweave.operators.strong_components import find_strong_components
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples


def repos(ids):
    return [(vertex, f"o/r{vertex}", 1.0) for vertex in ids]


def actors(ids):
    return [(vertex, f"dev{vertex}") for vertex in ids]


def with_unit_weights(pairs):
    return [(src, dst, 1.0) for src, dst in pairs]


def test_long_cycles_linked_in_one_direction_are_separate_strong_components(make_graph):
    edges = with_unit_weights(
        [*pairwise([*range(300), 0]), *pairwise([*range(300, 400), 300]), (7, 307)]
    )
    components = find_strong_components(make_graph(repos(range(401)), edges=edges))
    assert_rows_equal(components, brute_force.strong_components(range(401), edges))


def test_betweenness_of_stars_among_many_isolated_pairs(make_graph):
    pairs = [
        (0, 1),
        *((leaf % 2, leaf) for leaf in range(2, 40)),
        *((a, a + 1) for a in range(100, 400, 2)),
    ]
    exact = brute_force.betweenness(brute_force.neighbours(pairs))
    estimated = developer_betweenness(
        make_graph(actors=actors(range(400)), edges=with_unit_weights(pairs))
    )
    assert_rows_equal(estimated, exact.items(), tolerance=0.05)


def test_betweenness_is_split_across_tied_shortest_paths(make_graph):
    pairs = [(0, 1), (0, 2), (0, 3), (1, 4), (2, 4), (3, 5), (4, 6), (5, 6)]
    exact = brute_force.betweenness(brute_force.neighbours(pairs))
    estimated = developer_betweenness(
        make_graph(actors=actors(range(7)), edges=with_unit_weights(pairs)), error=0.005
    )
    assert dict(to_tuples(estimated)) == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_similar_repos_returns_all_pairs_meeting_threshold(make_graph, threshold):
    rng = random.Random(3)
    contributors = {
        repo: set(rng.sample(range(1000, 1014), rng.randint(1, 12)))
        for repo in range(120)
    }
    edges = with_unit_weights(
        (actor, repo) for repo, actor_ids in contributors.items() for actor in actor_ids
    )
    graph = make_graph(repos(contributors), actors(range(1000, 1014)), edges)
    overlaps = (
        (
            a,
            b,
            len(contributors[a] & contributors[b]),
            len(contributors[a] | contributors[b]),
        )
        for a, b in combinations(contributors, 2)
    )
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection / union >= threshold
    ]
    assert_rows_equal(similar_repos(graph, threshold, min_developers=1), expected)


def test_similar_repos_returns_all_pairs_when_many_repos_have_identical_contributors(
    make_graph,
):
    edges = with_unit_weights(
        (actor, repo) for repo in range(700) for actor in (1001, 1002, 1003)
    )
    similar_pairs = similar_repos(
        make_graph(repos(range(700)), actors([1001, 1002, 1003]), edges)
    )
    totals = similar_pairs.selectExpr(
        "count(*)", "count(DISTINCT repo_a, repo_b)", "min(jaccard)"
    )
    assert tuple(totals.first()) == (math.comb(700, 2), math.comb(700, 2), 1.0)
