"""Tests for the network store and the change tables across repeated and out-of-order runs."""

import pytest

from repoweave import NetworkStore, graph_status, network_sizes
from repoweave.operators.networks import build_networks, network_nest
from repoweave.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal, to_tuples
from tests.datasets import timestamp_at_minute
from tests.examples import ACTORS, EDGES, REPOS, edges


def make_network_keys_df(spark, *seeds):
    rows = [(kind, seed) for kind in ("repo", "developer") for seed in seeds]
    return spark.createDataFrame(rows, "kind STRING, seed STRING")


def log(spark, table_name, *changes):
    """Build a change log DataFrame from ``(change_id, minute, op, values...)`` tuples."""
    rows = [
        (change_id, timestamp_at_minute(minute), timestamp_at_minute(minute), *rest)
        for change_id, minute, *rest in changes
    ]
    return spark.createDataFrame(rows, SCHEMAS[table_name])


def test_store_preserves_existing_networks_and_skips_empty_ones(
    spark, make_graph, tmp_path
):
    graph = make_graph(REPOS, ACTORS, EDGES)
    store = NetworkStore(spark, tmp_path)
    requested_keys = make_network_keys_df(spark, "o/hub", "o/hub", "o/lonely")
    store.add_missing(graph, requested_keys)
    fetched = store.fetch(make_graph(REPOS, ACTORS, edges("5>1:1")), requested_keys)

    assert_rows_equal(
        fetched.select("seed", "stored_run"), [("o/hub", 1), ("o/hub", 1)]
    )
    assert_rows_equal(
        network_sizes(store.read()),
        [
            ("RepoService_RepoNetwork_o/hub", 4, 5),
            ("RepoService_DeveloperNetwork_o/hub", 3, 2),
        ],
    )
    assert_rows_equal(graph_status(graph, store.read()), [(6, 4, 18, 2, 7, 7)])
    assert_rows_equal(graph_status(graph), [(6, 4, 18, 0, 0, 0)])
    with pytest.raises(ValueError, match="30 candidates"):
        NetworkStore(spark, tmp_path, k=5).add_missing(graph, requested_keys)


def test_fetch_without_new_networks_writes_no_files(spark, make_graph, tmp_path):
    graph = make_graph(REPOS, ACTORS, EDGES)
    store = NetworkStore(spark, tmp_path)
    store.add_missing(graph, make_network_keys_df(spark, "o/hub"))
    files_before = sorted(tmp_path.rglob("*"))
    assert (
        store.fetch(
            graph, make_network_keys_df(spark, "o/hub", "o/lonely", "o/unknown")
        ).count()
        == 2
    )
    # The graph is never accessed when all requested networks are already stored.
    assert store.fetch(None, make_network_keys_df(spark, "o/hub")).count() == 2
    assert sorted(tmp_path.rglob("*")) == files_before


def test_refresh_rewrites_only_changed_networks_and_is_idempotent(
    spark, make_graph, tmp_path
):
    store = NetworkStore(spark, tmp_path)
    requested_keys = make_network_keys_df(spark, "o/hub", "o/out", "o/lonely")
    store.add_missing(make_graph(REPOS, ACTORS, EDGES), requested_keys)
    deleted_edges = edges("1>5:99 2>3:3 103>101:1")
    inserted_edges = edges("2>6:1")
    updated_graph = make_graph(
        REPOS, ACTORS, [e for e in EDGES if e not in deleted_edges] + inserted_edges
    )
    changed_pairs = make_graph(edges=deleted_edges + inserted_edges).edges

    assert_rows_equal(
        store.refresh(updated_graph, changed_pairs, requested_keys),
        [
            ("repo", "o/hub", "updated", 4, 4),
            ("developer", "o/hub", "kept", 3, 2),
            ("repo", "o/out", "removed", 0, 0),
            ("repo", "o/lonely", "added", 2, 1),
        ],
    )
    assert_rows_equal(
        store.refresh(updated_graph, changed_pairs, requested_keys).select("status"),
        [("kept",)] * 3,
    )
    assert_rows_equal(
        store.read().select("kind", "stored_run"),
        [("repo", 2), ("repo", 2), ("developer", 1)],
    )
    assert_rows_equal(
        store.read().drop("stored_run"),
        to_tuples(network_nest(build_networks(updated_graph, seeds=requested_keys))),
    )
