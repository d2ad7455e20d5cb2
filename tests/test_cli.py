"""Tests for the command-line interface."""

import json

import pytest

from repoweave import cli
from tests.compare import assert_rows_equal
from tests.datasets import write_folder
from tests.examples import ACTORS, EDGES, REPOS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns its stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def data(tmp_path):
    return write_folder(
        tmp_path / "data", repos=REPOS, actors=ACTORS, relationships=EDGES
    )


def test_pagerank_reads_input_table_and_writes_output_table(spark, run):
    spark.sql("CREATE TEMP VIEW cli_edges AS VALUES (1, 2, 3.0), (1, 3, 1.0)")
    run("pagerank", "-it", "cli_edges", "-ot", "cli_scores", "-p", 0.2, "-iter", 1)
    assert_rows_equal(spark.table("cli_scores"), [(1, 1.0), (2, 0.8), (3, 0.4)])


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "-it a",
        "--graph a -ot b",
        "-it a -ot b --colour red",
        "-it a -ot b -iter 0",
        "-it a -ot b -p half",
    ],
)
def test_pagerank_rejects_missing_unknown_and_invalid_options(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run("pagerank", *arguments.split())
    assert exc_info.value.code == 2


def test_networks_are_printed_and_counted_in_status(run, data, tmp_path):
    lines = run(
        "network",
        "--data",
        data,
        "--kind",
        "developer",
        "--store",
        tmp_path / "store",
        "o/alpha",
        "o/none",
    )
    assert [json.loads(line) for line in lines] == [
        {"nodes": [{"name": "dee", "value": 3.0}], "edges": []},
        {"error": "No valid data"},
    ]
    (line,) = run("status", "--data", data, "--store", tmp_path / "store")
    assert list(json.loads(line).values()) == [6, 4, 18, 1, 1, 0]


def test_network_pagerank_and_status_are_scoped_to_named_graph(
    spark, run, data, tmp_path
):
    def run_on_graph(name, *args):
        return run(*args, "--graphs", tmp_path / "graphs", "--graph", name)

    small_data = write_folder(
        tmp_path / "small", repos=REPOS[:2], relationships=[(2, 1, 1.0)]
    )
    for name, folder in {"main": data, "small": small_data}.items():
        run("publish", name, "--data", folder, "--graphs", tmp_path / "graphs")
    assert len(json.loads(run_on_graph("small", "network", "o/hub")[0])["nodes"]) == 2
    assert list(json.loads(run_on_graph("main", "status")[0]).values()) == [
        6,
        4,
        18,
        0,
        0,
        0,
    ]
    run_on_graph("small", "status", "--sizes", tmp_path / "sizes")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "sizes")),
        [("RepoService_RepoNetwork_o/hub", 2, 1)],
    )
    run_on_graph("small", "pagerank", "-ot", "named_scores", "-iter", 1)
    assert_rows_equal(spark.table("named_scores"), [(1, 1.0), (2, 1.0)])

    run("publish", "small", "--data", data, "--graphs", tmp_path / "graphs")
    assert run_on_graph("small", "status") == run_on_graph("main", "status")
    with pytest.raises(FileNotFoundError):
        run_on_graph("absent", "status")


def test_runs_listed_job_by_name(spark, run, data, tmp_path):
    assert any(line.startswith("graph_counts ") for line in run("jobs"))
    run("run", "graph_counts", "--data", data, "--result", tmp_path / "counts")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "counts")),
        [("repo", 6), ("actor", 4), ("relationship", 18)],
    )
