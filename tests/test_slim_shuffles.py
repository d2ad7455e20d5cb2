"""Tests that shuffles carry only the data needed downstream, without changing the results."""

from itertools import combinations

import pytest

from repoweave.operators import namesakes, networks, sketches
from repoweave.operators.collaboration import core_numbers
from repoweave.operators.loops import GraphLoop
from repoweave.operators.store import NetworkStore
from repoweave.sources.pruning import prune_by_keys
from repoweave.streaming.changes import TrackTopDevelopers
from tests.compare import assert_rows_equal, to_tuples

CLIQUES = [
    (a, b, 1.0)
    for a, b in combinations(range(12), 2)
    if a // 6 == b // 6 or (a, b) == (0, 6)
]


def repos(ids):
    return [(repo, f"o/r{repo}", 1.0) for repo in ids]


def test_network_is_stored_when_some_members_have_no_peers(spark, make_graph, tmp_path):
    graph = make_graph(
        repos(range(4)), edges=[(1, 0, 3.0), (2, 0, 2.0), (3, 0, 1.0), (1, 3, 7.0)]
    )
    stored = NetworkStore(spark, tmp_path).fetch(
        graph, spark.sql("SELECT 'repo' AS kind, 'o/r0' AS seed")
    )
    spokes = [("o/r0", f"o/r{repo}", 4.0 - repo) for repo in (1, 2, 3)]
    assert_rows_equal(
        stored.selectExpr("inline(edges)"), [*spokes, ("o/r1", "o/r3", 7.0)]
    )


def test_pruning_by_large_key_set_keeps_all_matches_with_few_false_positives(spark):
    pruned_df = prune_by_keys(
        spark.range(60_000).toDF("dst"), spark.range(0, 60_000, 20).toDF("dst")
    )
    assert pruned_df.filter("dst % 20 = 0").count() == 3000 and pruned_df.count() < 6000


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_edges_of_duplicate_names_are_merged_only_within_their_kind(
    make_graph, monkeypatch, most_broadcast
):
    monkeypatch.setattr(namesakes, "_MOST_BROADCAST", most_broadcast)
    actors = [(1, "ann"), (2, "bob"), (3, "cy")]
    edges = [(1, 0, 2.0), (2, 0, 1.0), (1, 3, 5.0), (1, 2, 6.0)]
    networks_df = networks.build_networks(
        make_graph([*repos(range(3)), (3, "o/r2", 1.0)], actors, edges)
    )
    peers = networks_df.filter("element = 'peer' AND seed = 'o/r0'").select(
        "source", "target", "value"
    )
    assert_rows_equal(
        peers, [("o/r1", "o/r2", 5.0), ("o/r1", "o/r2", 6.0), ("ann", "bob", 6.0)]
    )


def test_top_developers_job_copies_only_developer_to_repo_edges(
    spark, make_graph, tmp_path
):
    graph = make_graph(
        repos(range(2)),
        [(10, "ann"), (11, "bob")],
        [(10, 0, 2.0), (1, 0, 3.0), (10, 11, 4.0)],
    )
    job = TrackTopDevelopers(graph, str(tmp_path))
    job.begin()
    assert_rows_equal(
        job.graph.around(spark.range(12).toDF("dst")).edges.select(
            "src", "dst", "weight"
        ),
        [(10, 0, 2.0)],
    )


def test_k_core_state_retains_counts_of_neighbours_that_stop_sending_messages(
    make_graph, watch
):
    neighbour_count_expr = (
        "aggregate(counts.neighbours, 0L, (total, count) -> total + count)"
    )
    states = watch(
        GraphLoop,
        "advance",
        lambda checkpoint: dict(
            to_tuples(checkpoint.rows.selectExpr("id", neighbour_count_expr))
        ),
    )
    cores = core_numbers(
        make_graph(
            actors=[(n, f"dev{n}") for n in range(13)], edges=[*CLIQUES, (0, 12, 1.0)]
        )
    )
    degrees = dict.fromkeys(range(12), 5) | {0: 7, 6: 6, 12: 1}
    assert_rows_equal(
        cores, [(actor, degree, min(degree, 5)) for actor, degree in degrees.items()]
    )
    assert states[0] == degrees


def test_hub_audience_sketch_is_looked_up_instead_of_shuffled_per_edge(
    make_graph, watch
):
    edges = (
        [(src, 0, 1.0) for src in range(100, 400)]
        + [(0, repo, 1.0) for repo in range(1, 10)]
        + [(2, 1, 1.0)]
    )
    hub_sketch_counts = watch(
        sketches,
        "spread_join",
        lambda df: df.filter("src = 0 AND sketch IS NOT NULL").count(),
    )
    audiences = sketches.estimate_two_hop_audience(
        make_graph(repos(range(11)), edges=edges)
    )
    assert_rows_equal(
        audiences, (dict.fromkeys(range(10), 302) | {0: 301, 1: 303, 10: 1}).items()
    )
    assert hub_sketch_counts == [0]
