"""Tests for graph snapshot repair."""

import math

from repoweave import Graph
from repoweave.operators.repair import repair_graph
from tests.compare import assert_rows_equal, to_tuples
from tests.examples import edges


def test_repair_keeps_or_rejects_every_row_and_is_idempotent(make_graph):
    repos = [(1, "o/a", math.nan), (2, "o/a", 3.0), (3, "", None), (4, None, 1.0)]
    actors = [(4, "shadow"), (8, "o/a"), (9, None)]
    repair = repair_graph(
        make_graph(
            repos, actors, [*edges("8>1:1 8>2:5 1>2:1 4>3:1 3>1:0 7>1:1"), (3, 2, None)]
        )
    )
    tables = [repair.graph.repos, repair.graph.actors, repair.graph.edges]
    for table, rows in zip(
        tables,
        [[(1, "o/a", 3.0, 2), (3, "", None, 1)], [(8, "o/a", 1)], [(8, 1, 5.0, 2)]],
    ):
        assert_rows_equal(table, rows)
    assert_rows_equal(repair.mapping, [(1, 1), (2, 1), (3, 3), (8, 8)])
    assert dict(to_tuples(repair.rejects.groupBy("reason").count())) == {
        "no name": 2,
        "id of a repository": 1,
        "end is not a kept vertex": 2,
        "self-loop": 1,
        "weight is not positive and finite": 2,
    }

    second_repair = repair_graph(Graph(*(table.drop("input_rows") for table in tables)))
    assert (
        second_repair.rejects.isEmpty()
        and second_repair.mapping.filter("id <> merged_id").isEmpty()
    )
    assert_rows_equal(second_repair.graph.edges, [(8, 1, 5.0, 1)])
