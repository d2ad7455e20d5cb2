"""Accuracy tests for jobs with no SQL equivalent, using exact results, baselines and held-out edges."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from repoweave.plans import estimates, networks_sql, requests, requests_sql
from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples, sql_rows

POSITIVE_EDGES = "SELECT * FROM relationships WHERE isfinite(weight) AND weight > 0"
REPO_EDGES = f"{POSITIVE_EDGES} AND src <> dst AND src IN (SELECT id FROM repos) AND dst IN (SELECT id FROM repos)"
UPSERTS = "SELECT src, dst FROM relationship_changes WHERE op = 'upsert'"

pytestmark = pytest.mark.parametrize("dataset", ["awkward", "sf0.01"])


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job], ids=["job"])


def ids(folder, table):
    return {vertex for (vertex,) in sql_rows(folder, f"SELECT id FROM {table}")}


def query_edge_pairs(folder, src_table, dst_table):
    condition = (
        f"src IN (SELECT id FROM {src_table}) AND dst IN (SELECT id FROM {dst_table})"
    )
    return set(
        sql_rows(folder, f"SELECT src, dst FROM relationships WHERE {condition}")
    )


def fraction_within_tolerance(estimated, exact, rel_tol, abs_tol):
    assert estimated.keys() == exact.keys()
    return np.mean(
        [
            abs(estimated[key] - value) <= max(rel_tol * value, abs_tol)
            for key, value in exact.items()
        ]
    )


@parametrize_job(requests.network_json)
def test_network_json_matches_reference_networks(folder, result):
    def finite_or_none(number):
        return number if number is not None and math.isfinite(number) else None

    networks = {row[:2]: row[2:] for row in sql_rows(folder, networks_sql.NETWORK_NEST)}
    assert_rows_equal(
        result.select(["kind", "seed"]),
        (row[:2] for row in sql_rows(folder, requests_sql.SEED_KEYS)),
    )
    for kind, seed, node_count, edge_count, text in to_tuples(result):
        nodes, edges, *_ = networks.get((kind, seed), ((), ()))
        expected = {
            "nodes": [
                {"name": name, "value": finite_or_none(value)} for name, value in nodes
            ],
            "edges": [
                {"source": a, "target": b, "weight": finite_or_none(weight)}
                for a, b, weight in edges
            ],
        }
        assert json.loads(text) == (expected if nodes else {"error": "No valid data"})
        assert (node_count, edge_count, len(text.splitlines())) == (
            len(nodes),
            len(edges),
            1,
        )


@parametrize_job(estimates.approx_owner_developers)
def test_developer_estimates_are_within_tolerance(folder, result):
    exact = sql_rows(
        folder,
        """SELECT split_part(repo_name, '/', 1), count(*), count(DISTINCT src) FROM relationships JOIN repos ON id = dst
           WHERE contains(repo_name, '/') AND src IN (SELECT id FROM actors) GROUP BY 1""",
    )
    estimated, exact = (
        {row[:2]: row[2] for row in rows} for rows in (to_tuples(result), exact)
    )
    assert fraction_within_tolerance(estimated, exact, 0.05, 1) == 1


@parametrize_job(estimates.approx_two_hop_audience)
def test_audience_estimates_are_within_tolerance(folder, result):
    predecessors = brute_force.neighbours(
        sql_rows(folder, "SELECT dst, src FROM relationships"), directed=True
    )
    exact = {
        repo: len(
            {repo}.union(
                predecessors[repo], *(predecessors[src] for src in predecessors[repo])
            )
        )
        for repo in ids(folder, "repos")
    }
    assert fraction_within_tolerance(dict(to_tuples(result)), exact, 0.05, 1) == 1


@parametrize_job(estimates.approx_weight_quantiles)
def test_quantiles_are_within_rank_error(folder, result):
    label = "if({0} IN (SELECT id FROM repos), 'repo', if({0} IN (SELECT id FROM actors), 'actor', 'unknown'))"
    labels = f"{label.format('src')}, {label.format('dst')}"
    query = f"SELECT {labels}, list(weight) FROM relationships WHERE isfinite(weight) GROUP BY 1, 2"
    groups = {row[:2]: np.array(row[2]) for row in sql_rows(folder, query)}
    assert_rows_equal(
        result.select([0, 1, 2]),
        [(*key, percentile) for key in groups for percentile in (25, 50, 75, 90, 99)],
    )
    for source, target, percentile, count, weight in to_tuples(result):
        weights = groups[source, target]
        assert count == len(weights) and weight in weights
        assert (weights < weight).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (weights <= weight).sum() >= (percentile / 100 - 0.001) * count - 1


@parametrize_job(estimates.approx_heavy_vertices)
def test_finds_all_heavy_hitters(folder, result):
    edges = sql_rows(folder, "SELECT src, dst FROM relationships")
    exact = Counter(key for src, dst in edges for key in (("src", src), ("dst", dst)))
    estimated = {(side, vertex): count for side, vertex, count in to_tuples(result)}
    assert estimated.keys() >= {
        key for key, count in exact.items() if count >= 0.0005 * len(edges)
    }
    assert all(exact[key] >= 0.0004 * len(edges) for key in estimated)
    assert all(
        0 <= exact[key] - estimated[key] <= 0.0001 * len(edges) for key in estimated
    )


@parametrize_job(estimates.approx_developer_betweenness)
def test_betweenness_estimates_are_within_tolerance(folder, result):
    exact = brute_force.betweenness(
        brute_force.neighbours(query_edge_pairs(folder, "actors", "actors"))
    )
    estimated = dict(to_tuples(result))
    assert fraction_within_tolerance(estimated, exact, 0, 0.03) == 1
    assert all(estimated[actor] == 0 for actor, value in exact.items() if value == 0)
    ratio = sum(estimated.values()) / sum(exact.values())
    assert ratio == pytest.approx(1, abs=0.05)


def assert_ranked_lists(result, excluded, held_out):
    """Assert that items are distinct, not excluded, ranked consecutively by descending score, and flagged if held out."""
    rows = sorted(to_tuples(result))
    scores = {(actor, pos): score for actor, pos, _, score, _ in rows}
    assert (
        len({(actor, item) for actor, _, item, *_ in rows} - excluded)
        == len(rows)
        == len(scores)
    )
    for actor, pos, item, score, hit in rows:
        assert 0 <= score <= (scores[actor, pos - 1] if pos > 1 else 1) and hit == (
            (actor, item) in held_out
        )
