"""Shared fixtures for the Spark session, dataset folders and end-to-end job results."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from repoweave import build_session, read_graph
from tests.datasets import generate_edge_case_tables, write_folder
from tests.examples import WORKED_EXAMPLE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a UTC+05:30 offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return a function that resolves a dataset name to a generated folder or one under ``TEST_DATA_DIR``."""
    generated_folders = {
        "awkward": write_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
        "worked": write_folder(
            tmp_path_factory.mktemp("worked"), **WORKED_EXAMPLE_TABLES
        ),
    }

    def resolve_folder(dataset):
        if dataset in generated_folders:
            return generated_folders[dataset]
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"set TEST_DATA_DIR to the folder that holds the data set {dataset}"
            )
        return os.path.join(os.environ["TEST_DATA_DIR"], dataset)

    return resolve_folder


@pytest.fixture
def folder(folders, dataset):
    return folders(dataset)


@pytest.fixture(scope="session")
def job_runs(request, spark, folders):
    """Submit every job the selected tests need. Jobs are mostly idle on small data, so they run well concurrently."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)

    def run_job(job, dataset):
        return job(spark, folders(dataset)).toArrow()

    yield {
        key: pool.submit(run_job, *key)
        for key in dict.fromkeys(
            (params["job"], params["dataset"]) for params in test_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def start_jobs_early(request):
    request.getfixturevalue("job_runs")


def pytest_collection_modifyitems(items):
    """Order tests that block on background jobs last, so other tests run while the jobs are in progress."""
    items.sort(key=lambda item: "job_runs" in item.fixturenames)


@pytest.fixture
def result(job_runs, job, dataset):
    """Return the output of the test's ``job`` on its ``dataset`` as an Arrow table."""
    return job_runs[job, dataset].result()


@pytest.fixture(scope="session")
def make_graph(spark, tmp_path_factory):
    """Return a factory that writes the given rows to Parquet and reads them back as a graph."""

    def build_graph(repos=(), actors=(), edges=()):
        folder = write_folder(
            tmp_path_factory.mktemp("graph"),
            repos=repos,
            actors=actors,
            relationships=edges,
        )
        return read_graph(spark, folder)

    return build_graph


@pytest.fixture
def watch(monkeypatch):
    """Return a function that spies on a method, recording ``describe(result)`` per call. Background jobs are ignored."""

    def install_spy(target, name, describe):
        original_method = getattr(target, name)
        calls = []
        test_thread = threading.current_thread()

        def spy(*args, **kwargs):
            result = original_method(*args, **kwargs)
            if threading.current_thread() is test_thread:
                calls.append(describe(result))
            return result

        monkeypatch.setattr(target, name, spy)
        return calls

    return install_spy
