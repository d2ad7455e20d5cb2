"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

import importlib
import importlib.util

import pytest

from repoweave.plans import all_jobs
from tests.compare import assert_tables_equal, run_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if get_reference_sql(job)]
)
@pytest.mark.parametrize("dataset", ["awkward", "empty", "sf0.001"])
def test_job_matches_reference_sql(job, folder, result):
    assert_tables_equal(result, run_sql(folder, get_reference_sql(job)))


@pytest.mark.parametrize(
    "job", [job for job in all_jobs().values() if not get_reference_sql(job)]
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(result):
    assert result.num_rows == 0
