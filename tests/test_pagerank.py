"""Tests for weighted PageRank, edge type coercion and convergence."""

import math
import random
import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from repoweave import weighted_pagerank
from repoweave.operators import pagerank
from repoweave.operators.coercion import coerce_edges
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.examples import edges

SOURCE_AND_SINK_EDGES = edges("1>2:3 1>3:1 2>3:2 3>2:3 3>4:1")


@pytest.fixture
def namespace(spark):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.mark.parametrize(
    ("rows", "iterations", "scores"),
    [
        (SOURCE_AND_SINK_EDGES, 1, [1.0, 1.425, 1.2125, 0.3625]),
        (SOURCE_AND_SINK_EDGES, 2, [1.0, 1.56046875, 1.57375, 0.40765625]),
        (edges("1>2:0 2>3:1"), 1, [1.0, math.nan, 1.0]),
        (edges("1>2:0 2>3:1"), 2, [1.0, math.nan, math.nan]),
        (edges("1>2:1 1>3:-1"), 1, [1.0, math.inf, -math.inf]),
        (edges("1>2:3 1>2:-1 1>3:-2"), 1, [1.0, math.nan, -math.inf]),
        (edges("1>2:1 1>2:1 1>1:2"), 1, [0.575, 0.575]),
    ],
)
def test_scores_match_hand_computed_values(make_graph, rows, iterations, scores):
    assert_rows_equal(
        weighted_pagerank(make_graph(edges=rows).edges, iterations=iterations),
        enumerate(scores, start=1),
    )


def test_scores_match_reference_with_skewed_source(make_graph):
    rng = random.Random(1)
    rows = [
        (
            0 if n % 3 == 0 else rng.randrange(3000),
            rng.randrange(3000),
            rng.uniform(0.1, 5),
        )
        for n in range(9000)
    ]
    assert_rows_equal(
        weighted_pagerank(make_graph(edges=rows).edges, 0.3, 12),
        brute_force.pagerank(rows, 0.3, 12).items(),
    )


def test_scores_are_invariant_to_scaling_out_weights_of_a_vertex(make_graph):
    scaled = [
        (src, dst, weight * (1000 if src == 3 else 1))
        for src, dst, weight in SOURCE_AND_SINK_EDGES
    ]
    expected = brute_force.pagerank(SOURCE_AND_SINK_EDGES, iterations=5)
    assert_rows_equal(
        weighted_pagerank(make_graph(edges=scaled).edges.repartition(3), iterations=5),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("values", "edge"),
    [
        ("'1', '2', '1e2', 'extra'", (1, 2, 100.0)),
        ("1Y, 2BD, 0.1F", (1, 2, 0.1)),
        ("1 AS `a.b`, 2 AS `a.b`, 3", (1, 2, 3.0)),
    ],
)
def test_coerce_edges_casts_columns_by_position_via_string(spark, values, edge):
    assert_rows_equal(coerce_edges(spark.sql(f"SELECT {values}")), [edge], tolerance=0)


@pytest.mark.parametrize("values", ["1.0D, 2, 3", "1, 'x', 3", "1, 2, NULL"])
def test_coerce_edges_raises_on_malformed_row(spark, values):
    with pytest.raises(SparkRuntimeException, match="cannot read"):
        coerce_edges(spark.sql(f"SELECT {values}"))


def test_converges_to_tight_tolerance_on_rank_sink_cycle(make_graph):
    rows = edges("1>2:1 2>3:1 3>1:1") + [(source, 1, 1.0) for source in range(10, 60)]
    scores = pagerank.pagerank_to_tolerance(
        make_graph(edges=rows).edges, tolerance=1e-4, reset_prob=0.3
    )
    assert_rows_equal(
        scores, brute_force.pagerank(rows, 0.3, 400).items(), tolerance=1e-4
    )
