"""Tests for the network construction rules."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repoweave import (
    collaborator_network,
    developer_network,
    network_nest,
    out_edges_to,
    read_graph,
    repo_network,
    vertex_lookup,
)
from repoweave.operators.candidates import in_neighbors
from repoweave.operators.networks import build_networks
from repoweave.plans import networks_sql
from tests.compare import assert_rows_equal, to_tuples, sql_rows
from tests.examples import ACTORS, EDGES, REPOS, edges


def format_networks(networks):
    """Map each seed to two strings listing its nodes and its edges, in chart order."""
    return {
        seed: (
            " ".join(f"{name}={value:g}" for name, value in nodes),
            " ".join(f"{a}>{b}:{w:g}" for a, b, w in links),
        )
        for _, seed, nodes, links, *_ in to_tuples(network_nest(networks))
    }


def test_repo_network_has_reversed_spokes_and_only_earlier_to_later_peers(make_graph):
    assert format_networks(
        repo_network(
            make_graph(REPOS, ACTORS, EDGES), ["o/hub", "o/lonely", "o/none", "O/HUB"]
        )
    ) == {
        "o/hub": (
            "o/hub=10 o/alpha=8 o/beta=6 o/gamma=4",
            "o/hub>o/alpha:9 o/hub>o/beta:7 o/hub>o/gamma:5 o/alpha>o/beta:3 o/alpha>o/gamma:1.5",
        )
    }


def test_developer_network_has_no_seed_node_and_no_spokes(make_graph):
    assert format_networks(developer_network(make_graph(REPOS, ACTORS, EDGES))) == {
        "o/hub": ("ann=6 bob=4 cy=4", "ann>bob:2 bob>cy:0.5"),
        "o/alpha": ("dee=3", ""),
    }


def test_parallel_edges_and_self_loops_count_toward_top_k(make_graph):
    graph = make_graph(
        REPOS, edges=edges("2>1:9 1>1:8 2>1:7 3>1:6 4>1:5 2>3:3 2>2:2 1>3:1")
    )
    assert format_networks(repo_network(graph, "o/hub", k=4))["o/hub"] == (
        "o/hub=10 o/alpha=8 o/beta=6",
        "o/hub>o/alpha:9 o/hub>o/beta:6 o/alpha>o/alpha:2 o/alpha>o/beta:3 o/alpha>o/hub:7 o/alpha>o/hub:9"
        " o/hub>o/beta:1 o/alpha>o/beta:3",
    )


def test_vertices_with_duplicate_names_are_merged(make_graph):
    graph = make_graph(
        [*REPOS, (7, "o/hub", 20.0), (8, "o/alpha", 30.0)],
        edges=edges("2>7:9 3>1:7 8>3:5"),
    )
    assert format_networks(repo_network(graph, "o/hub"))["o/hub"] == (
        "o/hub=20 o/alpha=8 o/beta=6",
        "o/hub>o/alpha:9 o/hub>o/beta:7 o/alpha>o/beta:5",
    )


@pytest.mark.parametrize(
    ("fifth", "guard", "keeps_edge"),
    [("c/d", False, True), ("c/d", True, False), ("c/😀", True, True)],
)
def test_name_length_guard_counts_utf16_units(make_graph, fifth, guard, keeps_edge):
    repos = [*REPOS, (7, "a/b", 1.0), (8, fifth, 1.0)]
    graph = make_graph(
        repos, edges=edges("2>1:9 3>1:8 4>1:7 7>1:6 8>1:5 5>1:4 7>5:2 8>5:3")
    )
    peers = repo_network(graph, "o/hub", name_length_guard=guard).filter(
        "element = 'peer'"
    )
    assert_rows_equal(
        peers.select("source"), [("a/b",), (fifth,)] if keeps_edge else [("a/b",)]
    )


@pytest.mark.parametrize(
    ("draw", "statement"),
    [
        (repo_network, networks_sql.REPO_NETWORK),
        (developer_network, networks_sql.DEVELOPER_NETWORK),
        (collaborator_network, networks_sql.COLLABORATOR_NETWORK),
    ],
    ids=["repo", "developer", "collaborator"],
)
def test_seed_subset_matches_filtered_full_result(spark, folders, draw, statement):
    names = ["own0/r0", "own0/r0", "dev9", "nobody", None]
    seeds_df = spark.createDataFrame([(name,) for name in names], "any_name STRING")
    expected = [
        row for row in sql_rows(folders("awkward"), statement) if row[0] in names
    ]
    assert expected
    assert_rows_equal(
        draw(read_graph(spark, folders("awkward")), seeds_df).drop("kind"), expected
    )


def reference_repo_network(repos, links, k):
    """Yield the expected repo network rows, computed seed by seed in plain Python."""
    name_by_id = {row[0]: row[1] for row in repos if row[1] is not None}
    influence_by_id = {row[0]: row[2] for row in repos}
    named_edges = [
        (src, dst, weight)
        for src, dst, weight in links
        if src in name_by_id and dst in name_by_id
    ]

    def sort_key(edge):
        src, dst, weight = edge
        return (
            (
                (2, 0)
                if weight is None
                else (0, 0) if math.isnan(weight) else (1, -weight)
            ),
            name_by_id[src],
            src,
            dst,
        )

    for seed in set(name_by_id.values()):
        top_edges = sorted(
            (edge for edge in named_edges if name_by_id[edge[1]] == seed), key=sort_key
        )[:k]
        candidate_names = [name_by_id[src] for src, _, _ in top_edges]
        for pos, (src, dst, weight) in enumerate(top_edges, start=1):
            if pos == 1:
                yield seed, "node", 0, seed, None, influence_by_id[dst]
            if name_by_id[src] not in [seed, *candidate_names[: pos - 1]]:
                yield seed, "node", pos, name_by_id[src], None, influence_by_id[src]
                yield seed, "spoke", pos, seed, name_by_id[src], weight
            for peer_src, peer_dst, peer_weight in named_edges:
                if (
                    name_by_id[peer_src] == name_by_id[src]
                    and name_by_id[peer_dst] in candidate_names[pos:]
                ):
                    yield seed, "peer", pos, name_by_id[peer_src], name_by_id[
                        peer_dst
                    ], peer_weight


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    names=st.lists(
        st.sampled_from([None, "", "a", "A", "b", "Ａ", "😀"]), min_size=8, max_size=8
    ),
    links=st.lists(
        st.tuples(
            st.integers(0, 8),
            st.integers(0, 8),
            st.sampled_from([None, math.nan, math.inf, -1.0, 0.0, 2.0]),
        ),
        min_size=30,
        max_size=60,
    ),
    k=st.integers(1, 8),
)
def test_random_graphs_match_reference_implementation(make_graph, names, links, k):
    repos = [(vertex, name, float(vertex)) for vertex, name in enumerate(names)]
    assert_rows_equal(
        repo_network(make_graph(repos, edges=links), k=k).drop("kind"),
        reference_repo_network(repos, links, k),
    )


def test_plan_applies_top_k_before_shuffle_and_avoids_expensive_operators(
    make_graph, capsys
):
    repo_network(make_graph(REPOS, ACTORS, EDGES)).explain()
    plan = capsys.readouterr().out
    assert "row_number(), 30, Partial" in plan
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


def test_building_all_networks_scans_edges_twice(make_graph, capsys):
    networks = repo_network(make_graph(REPOS, ACTORS, EDGES))
    networks.collect()
    networks.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("FileScan parquet [src")
        == 2
    )


def test_single_seed_id_filters_are_pushed_down_to_edge_scans(make_graph, capsys):
    graph = make_graph(REPOS, ACTORS, EDGES)
    in_neighbors(graph, ["repo"], "o/hub").explain("formatted")
    assert "EqualTo(dst,1)" in capsys.readouterr().out
    repo_network(graph, "o/hub").explain("formatted")
    assert "In(dst, [2,3,4])" in capsys.readouterr().out


def test_invalid_arguments_raise_value_error(make_graph):
    graph = make_graph(REPOS, ACTORS, EDGES)
    with pytest.raises(ValueError, match="at least 1"):
        repo_network(graph, k=0)
    with pytest.raises(ValueError, match="kinds"):
        build_networks(graph, ["actor"])
    with pytest.raises(ValueError, match="label"):
        vertex_lookup(graph, "developer", "ann")


def test_lookups_by_name(make_graph):
    graph = make_graph(
        [*REPOS, (7, "o/hub", None), (8, 'o/"quoted\\', 3.0)], ACTORS, EDGES
    )
    result = vertex_lookup(graph, "repo", ["o/hub", "o/hub", 'o/"quoted\\', "ann"])
    assert_rows_equal(
        result, [(1, "o/hub", 10.0), (7, "o/hub", None), (8, 'o/"quoted\\', 3.0)]
    )
    assert_rows_equal(vertex_lookup(graph, "actor", []), [])
    assert_rows_equal(
        out_edges_to(graph, "actor", "ann", ["bob", "bob", "cy", "o/hub"]),
        [("ann", "bob", 2.0)],
    )
