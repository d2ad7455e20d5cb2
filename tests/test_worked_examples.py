"""End-to-end job tests on ``examples.WORKED_EXAMPLE_TABLES``, checked against hand-computed rows."""

import math
from datetime import date

import pytest

from repoweave.operators.network_reports import network_coverage
from tests.compare import assert_rows_equal
from tests.examples import REPOS

NAN = math.nan
SUNDAY = date(2024, 3, 17)
MONDAY = date(2024, 3, 18)

# The first repository's component of the L1-normalized leading eigenvector of [[32, 8], [8, 4]].
EXPECTED_AUTHORITY = 8 / (math.sqrt(260) - 6)
# Repositories 1 and 2 form a cycle, so each converged score is the solution of one linear equation.
EXPECTED_PERSONALIZED_RANK = (0.45 + 0.85 * 0.1275) / (1 - 0.85**2)
EXPECTED_RANK = (0.15 + 0.85 * (0.15 + 0.85 / 3 + 11 / 3)) / (1 - 0.85**2)


def test_coverage_counts_ties_excluded_by_top_k_cutoff(make_graph):
    tied_edges = [(2, 1, NAN), (3, 1, 12.0), *[(4, 1, 1.0)] * 38, (5, 1, None)]
    assert_rows_equal(
        network_coverage(make_graph(REPOS, edges=tied_edges + [(1, 2, None)] * 33)),
        [("repo", "o/hub", 41, 0.8, 10), ("repo", "o/alpha", 33, None, 3)],
    )
