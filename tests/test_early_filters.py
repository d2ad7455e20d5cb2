"""Tests that non-matching edges are pruned before the shuffle and that stored data is compressed."""

import pytest

from repoweave import Graph
from repoweave.operators import candidates, collaboration, edges, networks, sketches
from repoweave.sources import documents, pruning, stored_table
from repoweave.sources.scratch import materialize
from tests.compare import assert_rows_equal, to_tuples

REPO_EDGES = [(1, 0, 3.0), (2, 0, 2.0), (1, 2, 7.0)]
DEVELOPER_EDGES = [(100, 101, 1.0), (101, 102, 1.0), (102, 100, 1.0)]
DEVELOPER_REPO_EDGES = [
    (actor, repo, 1.0) for actor in range(100, 130) for repo in range(30)
]


@pytest.fixture(scope="module")
def graph(spark):
    """A graph of mostly developer-to-repository edges, in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges_df = session.createDataFrame(
        REPO_EDGES + DEVELOPER_EDGES + DEVELOPER_REPO_EDGES,
        "src BIGINT, dst BIGINT, weight DOUBLE",
    )
    repos_df = session.range(30).selectExpr(
        "id", "concat('o/r', id) AS repo_name", "1D AS influence"
    )
    return Graph(
        repos_df,
        session.range(100, 130).selectExpr("id", "concat('dev', id) AS actor_login"),
        materialize(edges_df),
    )


def test_key_filter_packs_many_keys_into_few_rows(spark, watch):
    row_counts = watch(pruning, "materialize", lambda df: df.count())
    pruned_df = pruning.prune_by_keys(
        spark.range(60_000).toDF("dst"),
        spark.range(0, 60_000, 20).selectExpr("int(id) AS dst"),
    )
    assert (
        pruned_df.filter("dst % 20 = 0").count() == 3000
        and pruned_df.count() < 6000
        and row_counts[0] < 40
    )


def test_bucketed_copy_uses_zstd_compression(graph, tmp_path):
    bucketed_copy = pruning.BucketedCopy(graph.edges, ["dst"], str(tmp_path))
    assert_rows_equal(
        bucketed_copy.near(graph.spark.sql("SELECT 101L AS dst")), [(100, 101, 1.0)]
    )
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}


def test_stored_table_uses_zstd_compression(spark, tmp_path):
    table = stored_table.StoredTable(spark, tmp_path, "id BIGINT")
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}


def test_exported_documents_are_compressed(spark, tmp_path):
    row = ("repo", "o/r0", 1, 0, '{"name":"o/r0","value":1.0}' * 1000)
    documents.export_documents(
        spark.createDataFrame([row], documents._SCHEMA), str(tmp_path)
    )
    assert_rows_equal(documents.read_documents(spark, str(tmp_path)), [row])
    assert 0 < sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 2700


def test_networks_are_not_reshuffled_when_joined_to_requests(graph, capsys):
    flat_df = graph.repos.selectExpr(
        "if(id < 9, 'repo', 'developer')",
        "repo_name",
        "'node'",
        "0",
        "'a'",
        "'b'",
        "1D",
    )
    flat_df = flat_df.toDF(
        "kind", "seed", "element", "pos", "source", "target", "value"
    )
    responses_df = networks.network_json(
        networks.network_nest(flat_df.repartition(*candidates.BY_SEED)), flat_df
    )
    responses_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
        and responses_df.filter("node_count = 1").count() == 30
    )


def test_core_numbers_prunes_edges_to_repos_before_join(graph, watch):
    row_counts = watch(edges, "hub_join", lambda df: df.count())
    assert_rows_equal(
        collaboration.core_numbers(graph).filter("core_number > 0"),
        [(n, 2, 2) for n in (100, 101, 102)],
    )
    assert max(row_counts) < 50


def test_edges_to_other_seeds_are_pruned_before_name_lookup(graph, watch):
    row_counts = watch(candidates, "hub_join", lambda df: df.count())
    incoming_df = candidates.get_incoming_edges(
        graph, candidates.seed_vertices(graph).filter("dst = 2")
    )
    assert_rows_equal(
        incoming_df.select("kind", "src"),
        [("repo", 1), *(("developer", actor) for actor in range(100, 130))],
    )
    assert max(row_counts) < 100


def test_audience_estimate_avoids_joining_all_edges_to_repos(graph, watch):
    join_calls = watch(sketches, "hub_join", bool)
    audiences_df = sketches.estimate_two_hop_audience(
        graph.with_edges(graph.edges.union(graph.edges))
    )
    assert_rows_equal(
        audiences_df, (dict.fromkeys(range(30), 31) | {0: 33, 2: 32}).items()
    )
    assert not join_calls


def test_edges_between_different_kinds_are_pruned_before_peer_lookup(graph, watch):
    row_counts = watch(networks, "_keyed", lambda keyed: keyed[1].count())
    ranked_df = candidates.top_candidates(candidates.in_neighbors(graph, ["repo"]))
    edges_df = (
        networks.network_edges(graph, ranked_df, ["repo"])
        .filter("seed = 'o/r0'")
        .select("source", "target", "value")
    )
    assert sorted(to_tuples(edges_df)) == [
        ("o/r0", "o/r1", 3.0),
        ("o/r0", "o/r2", 2.0),
        ("o/r1", "o/r2", 7.0),
    ]
    assert row_counts[0] < 50


def test_network_counts_prunes_edges_outside_requested_networks(graph, watch):
    row_counts = watch(networks, "_keyed", lambda keyed: keyed[1].count())
    seeds_df = graph.spark.sql("SELECT 'repo' AS kind, 'o/r0' AS seed")
    assert_rows_equal(
        networks.network_counts(graph, seeds=seeds_df), [("repo", "o/r0", 3, 3)]
    )
    assert row_counts[0] < 10
