"""Tests that expensive DataFrames are computed once, even when they are read several times."""

from repoweave.operators import edges as edge_views
from repoweave.operators.quality import edge_kind_summary
from repoweave.operators.store import NetworkStore
from repoweave.plans import requests
from tests.compare import assert_rows_equal
from tests.examples import ACTORS, REPOS, edges


def test_refresh_reads_materialized_merged_edges(
    spark, folders, tmp_path, monkeypatch, capsys
):
    class StubNetworkStore(NetworkStore):
        def add_missing(self, graph, requested_keys, run=None):
            return None

        def refresh(self, graph, changed_pairs, requested_keys):
            return graph.edges

    def make_store(session, path):
        return (StubNetworkStore if path.startswith(str(tmp_path)) else NetworkStore)(
            session, path
        )

    monkeypatch.setattr(requests, "NetworkStore", make_store)
    requests.network_store_refresh(spark, folders("worked"), str(tmp_path)).explain()
    assert "Join" not in capsys.readouterr().out


def test_edge_kind_summary_detects_hubs_without_reaggregating_pairs(
    make_graph, watch, capsys
):
    hub_join_calls = watch(edge_views, "hub_join", lambda joined: joined.explain())
    summary = edge_kind_summary(
        make_graph(REPOS, ACTORS, edges("1>101:1 101>1:2 101>1:3"))
    )
    assert len(hub_join_calls) == 2 and "keys=[low" not in capsys.readouterr().out
    assert_rows_equal(
        summary,
        [("repo", "actor", 1, 1, 1, 1.0, 1.0), ("actor", "repo", 2, 1, 1, 5.0, 3.0)],
    )
