"""Tests that target lists are joined to edges exactly, without exploding the lists first."""

from repoweave.operators.overlaps import join_edges_by_target_list
from tests.compare import assert_rows_equal


def test_target_list_join_matches_each_edge_once_without_explode_on_skewed_source(
    spark, capsys
):
    edges = [("repo", "hub", f"r{n}", float(n)) for n in range(3000)]
    edges += [
        (kind, f"r{n}", f"r{n + 1}", 1.0)
        for n in range(40)
        for kind in ("repo", "repo", "developer")
    ]
    target_lists = [
        ("repo", name, [f"r{n + k}" for k in range(20)], n)
        for n in range(50)
        for name in ("hub", f"r{n}")
    ]
    joined = join_edges_by_target_list(
        spark.createDataFrame(
            target_lists, "kind STRING, source STRING, targets ARRAY<STRING>, seed INT"
        ),
        spark.createDataFrame(
            edges, "kind STRING, source STRING, target STRING, weight DOUBLE"
        ),
    )
    expected = [
        (*edge, row[3])
        for row in target_lists
        for edge in edges
        if edge[:2] == row[:2] and edge[2] in row[2]
    ]
    assert_rows_equal(
        joined.select("kind", "source", "target", "weight", "seed"), expected
    )
    joined.explain()
    assert "explode(targets" not in capsys.readouterr().out
