"""Tests that block-based loops add little storage and shuffle overhead beyond their messages."""

import pytest

from repoweave.operators import pagerank
from tests import brute_force
from tests.compare import assert_rows_equal

EDGE_ROWS = [(n, (n * step + 1) % 30, 1.0 + step) for n in range(40) for step in (1, 7)]


def test_arrow_batch_byte_limit_is_disabled_only_in_loop_session(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "64")
    with pagerank.PageRankLoop(
        session.createDataFrame(EDGE_ROWS, "src BIGINT, dst BIGINT, weight DOUBLE"), 0.3
    ) as loop:
        assert loop._layout.sparkSession.conf.get(conf_key) == str(2**31 - 1)
        assert_rows_equal(
            loop.iterate(1), brute_force.pagerank(EDGE_ROWS, 0.3, 1).items()
        )
    assert session.conf.get(conf_key) == "64"


def test_materialized_loop_edges_use_zstd_compression(make_graph):
    with pagerank.PageRankLoop(make_graph(edges=EDGE_ROWS).edges, 0.3) as loop:
        assert {path.split(".")[-2] for path in loop.edges.inputFiles()} == {"zstd"}
