"""Tests that skewed keys are distributed across tasks without changing the results."""

from concurrent.futures import wait
from itertools import accumulate, chain, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from repoweave import Graph, repo_network
from repoweave.operators.candidates import in_neighbors, member_vertices
from repoweave.operators.edges import named_edges
from repoweave.operators.loops import GraphLoop, by_target
from repoweave.operators.overlaps import shared_groups
from repoweave.operators.sketches import find_heavy_hitters
from repoweave.operators.skew import (
    hub_join,
    many_to_many_join,
    with_running_totals,
    top_k,
    with_group_totals,
)
from tests.compare import assert_rows_equal, to_tuples


@pytest.fixture
def as_if_large(spark):
    """Return a session that simulates large inputs: low skew thresholds, no auto-broadcast, no partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def make_skewed_df(session, num_rows):
    return session.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "id"
    )


def test_group_totals_use_skew_join_even_before_an_aggregate(as_if_large, capsys):
    totals_df = with_group_totals(
        make_skewed_df(as_if_large, 60_000), "key", size=F.count("*")
    )
    summary = totals_df.groupBy("key").agg(F.max("size"), F.max("id"))
    assert (None, 20_000, 59_997) in map(tuple, summary.collect())
    summary.explain()
    assert "skew=true" in capsys.readouterr().out


def test_many_to_many_join_distributes_key_skewed_on_both_sides(as_if_large):
    left = as_if_large.range(60).selectExpr("if(id < 50, NULL, id) AS key")
    joined = many_to_many_join(left, make_skewed_df(as_if_large, 60_000), "key")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 50 * 20_000 + 10 * 40 and max(partition_sizes) < 200_000
    )


@pytest.mark.parametrize(
    ("join", "hot_end"),
    [
        (in_neighbors, "src"),
        (lambda graph: named_edges(graph.edges, member_vertices(graph), "kind"), "dst"),
    ],
    ids=["candidates", "named edges"],
)
def test_hub_edges_are_distributed_with_aqe_disabled(as_if_large, join, hot_end):
    as_if_large.conf.set("spark.sql.adaptive.enabled", "false")
    repos = as_if_large.range(5000).selectExpr(
        "id", "string(id) AS repo_name", "1D AS influence"
    )
    edges = as_if_large.range(90_000).selectExpr(
        "id % 4999 AS src", "id % 4993 AS dst", "double(id) AS weight"
    )
    edges = edges.withColumn(hot_end, expr(f"if(weight % 3 = 0, 7, {hot_end})"))
    joined = join(
        Graph(
            repos,
            repos.selectExpr("id + 5000 AS id", "repo_name AS actor_login"),
            edges,
        )
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9000


def test_hub_join_avoids_sort_for_small_lookup_table(as_if_large, capsys):
    joined = hub_join(
        make_skewed_df(as_if_large, 6000), as_if_large.range(1000).toDF("key"), "key"
    )
    joined.explain()
    assert "Sort" not in capsys.readouterr().out and joined.count() == 4000


def test_duplicate_peer_edges_are_preserved_across_many_networks(make_graph):
    repos = [(repo, f"o/r{repo}", 1.0) for repo in range(3002)]
    edges = [(hub, seed, 9.0 - hub) for seed in range(2, 3002) for hub in (0, 1)] + [
        (0, 1, 1.0)
    ] * 40
    peers = repo_network(make_graph(repos, edges=edges)).filter("element = 'peer'")
    assert_rows_equal(
        peers.groupBy("seed").count(), [(name, 40) for _, name, _ in repos[2:]]
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_running_totals_accumulate_across_range_partitions(as_if_large, group):
    rows = sorted(to_tuples(make_skewed_df(as_if_large, 3000)), key=lambda row: -row[1])
    groups = (
        [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]
        if group
        else [rows]
    )
    totals = chain.from_iterable(
        accumulate(amount for _, amount in group_rows) for group_rows in groups
    )
    expected = [
        (*row, total) for row, total in zip(chain(*groups), totals, strict=True)
    ]
    assert_rows_equal(
        with_running_totals(
            make_skewed_df(as_if_large, 3000), group, [desc("id")], total=col("id")
        ),
        expected,
    )


def test_top_k_beyond_the_map_side_limit(as_if_large):
    hot_key_df = top_k(make_skewed_df(as_if_large, 6000), "key", ["id"], 1500).filter(
        "key IS NULL"
    )
    assert_rows_equal(
        hot_key_df, [(None, 3 * index, index + 1) for index in range(1500)]
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_graph_loop_distributes_hub_edges_and_preserves_session_config(
    as_if_large, reverse
):
    endpoint_exprs = ["if(id % 3 = 0, 0, id)", "id + 1"]
    edges = (
        as_if_large.range(300_000)
        .selectExpr(*(reversed(endpoint_exprs) if reverse else endpoint_exprs))
        .toDF("src", "dst")
    )
    with GraphLoop(edges) as loop:
        messages = loop.along(as_if_large.range(300_000), reverse=reverse)
        partition_sizes = [
            size for _, size in messages.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 80_000
    assert as_if_large.conf.get("spark.sql.adaptive.enabled") == "true"


def test_superstep_shuffles_messages_but_not_edges(spark, capsys):
    with GraphLoop(spark.range(100).selectExpr("id AS src", "id % 7 AS dst")) as loop:
        state, shuffle_counts = spark.range(100), []
        for _ in range(3):
            state = by_target(loop.along(state)).count()
            state.explain()
            shuffle_counts.append(capsys.readouterr().out.count("ENSURE_REQUIREMENTS"))
    assert shuffle_counts == [2, 3, 4]


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def test_graph_loop_recovers_from_executor_loss(spark, job_runs):
    wait(job_runs.values())
    step_counter = count(1)
    with GraphLoop(
        spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst")
    ) as loop:

        def run_superstep(state):
            if next(step_counter) in (15, 25, 33):
                simulate_executor_loss(spark)
            return by_target(loop.along(state)).count()

        assert_rows_equal(
            loop.advance(spark.range(1), run_superstep, 35).rows, [(35, 1)]
        )


def test_shared_groups_cost_is_bounded_by_lower_degree_endpoint(as_if_large):
    # Expanding the hub's groups for each of its pairs would produce ten billion rows.
    spokes = as_if_large.range(1, 100_001)
    memberships = spokes.selectExpr("explode(array(0, id)) AS member", "id AS group")
    assert (
        shared_groups(spokes.selectExpr("0L AS src", "id AS dst"), memberships).count()
        == 100_000
    )


def test_heavy_hitters_are_counted_exactly_among_many_low_degree_vertices(spark):
    edges = spark.range(0, 200_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id) AS src", "if(id % 100 = 1, -2, id) AS dst"
    )
    assert_rows_equal(
        find_heavy_hitters(edges, share=0.01), [("src", -1, 66_667), ("dst", -2, 2000)]
    )
