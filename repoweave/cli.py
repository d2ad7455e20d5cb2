"""The command line: publish a graph, rank it, print networks or the status, or run any ready-made job."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from repoweave.model import KINDS, NETWORK_SIZE, Graph
from repoweave.operators import networks, pagerank
from repoweave.operators.named_graphs import NamedGraph
from repoweave.operators.rank_tables import pagerank_job
from repoweave.operators.status import graph_status, network_sizes
from repoweave.operators.store import NetworkStore
from repoweave.plans import all_jobs
from repoweave.session import build_session
from repoweave.sources.catalog import write_rank_table
from repoweave.sources.graphs import (
    publish_graph,
    get_published_folder,
    read_checked_graph,
)

_DATA_HELP = "folder that holds the input tables"
_GRAPHS_HELP = "folder that holds the published graphs"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run a subcommand. Exits on unknown or missing options before starting Spark."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "graph", None) and not options.graphs:
        parser.error("--graph needs --graphs, the folder that it was published in")
    options.command(options)


def _cmd_publish(options: argparse.Namespace) -> None:
    """Check a snapshot and store it under a name, which the other commands then take as --graph."""
    publish_graph(
        read_checked_graph(build_session(), options.data), options.graphs, options.name
    )


def _cmd_pagerank(options: argparse.Namespace) -> None:
    """Score the edges of a catalog table or a named graph and replace the rows of a score table."""
    if options.graph:
        named_graph = NamedGraph(build_session(), options.graphs, options.graph)
        write_rank_table(
            named_graph.pagerank(options.reset_prob, options.iterations),
            options.out_table,
        )
        return
    pagerank_job(
        build_session(),
        options.in_table,
        options.out_table,
        reset_prob=options.reset_prob,
        iterations=options.iterations,
        reject_table=options.reject_table,
    )


def _cmd_network(options: argparse.Namespace) -> None:
    """Print the chart document of each named repository, one per line."""
    spark = build_session()
    graph, store = _load_graph_and_store(spark, options, options.k)
    requests = spark.createDataFrame(
        [(options.kind, name) for name in options.names], "kind STRING, seed STRING"
    )
    if store:
        nested_networks = store.fetch(graph, requests)
    else:
        nested_networks = networks.network_nest(
            networks.build_networks(graph, [options.kind], options.names, options.k)
        )
    json_by_seed = dict(
        networks.network_json(nested_networks, requests)
        .select("seed", "json")
        .collect()
    )
    for name in options.names:
        print(json_by_seed[name])


def _cmd_status(options: argparse.Namespace) -> None:
    """Print the graph's counts and the totals of a network store."""
    if options.sizes and not (options.store or options.graph):
        raise SystemExit("--sizes needs --store or --graph")
    graph, store = _load_graph_and_store(build_session(), options)
    stored_networks = store.read() if store else None
    if options.sizes:
        network_sizes(stored_networks).write.parquet(options.sizes)
    print(json.dumps(graph_status(graph, stored_networks).first().asDict()))


def _cmd_jobs(_options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{job.__doc__}")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a ready-made job and write its result as Parquet."""
    job = all_jobs()[options.job]
    job_kwargs = {"output": options.output} if options.output else {}
    if job_kwargs and "output" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables, so it takes no --output")
    spark = build_session()
    data_dir = (
        get_published_folder(spark, options.graphs, options.graph)
        if options.graph
        else options.data
    )
    job(spark, data_dir, **job_kwargs).write.parquet(options.result)


def _load_graph_and_store(
    spark: SparkSession, options: argparse.Namespace, k: int = NETWORK_SIZE
) -> tuple[Graph, NetworkStore | None]:
    store = NetworkStore(spark, options.store, k) if options.store else None
    if not options.graph:
        return read_checked_graph(spark, options.data), store
    named_graph = NamedGraph(spark, options.graphs, options.graph, k)
    return named_graph.graph, store or named_graph.store


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="repoweave", description=__doc__, allow_abbrev=False
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *source_flags: str, source_help: str = _DATA_HELP
    ) -> argparse.ArgumentParser:
        """Register a subcommand. If ``source_flags`` is given, require either that option or ``--graph``."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(command=handler)
        if source_flags:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(*source_flags, help=source_help)
            source_group.add_argument("--graph", help="name of a published graph")
            subparser.add_argument("--graphs", help=_GRAPHS_HELP)
        return subparser

    publish_parser = add_command("publish", _cmd_publish)
    publish_parser.add_argument("name")
    publish_parser.add_argument("--data", required=True, help=_DATA_HELP)
    publish_parser.add_argument("--graphs", required=True, help=_GRAPHS_HELP)

    pagerank_parser = add_command(
        "pagerank",
        _cmd_pagerank,
        "-it",
        "--in-table",
        source_help="its first columns are source, target and weight",
    )
    pagerank_parser.add_argument(
        "-ot", "--out-table", required=True, help="created if absent"
    )
    pagerank_parser.add_argument(
        "-p", "--reset-prob", type=float, default=pagerank.RESET_PROB
    )
    pagerank_parser.add_argument(
        "-iter", "--iterations", type=_positive_int, default=pagerank.ITERATIONS
    )
    pagerank_parser.add_argument(
        "--reject-table", help="set unreadable rows aside here instead of failing"
    )

    network_parser = add_command("network", _cmd_network, "--data")
    network_parser.add_argument("names", nargs="+", metavar="OWNER/REPO")
    network_parser.add_argument("--kind", choices=KINDS, default="repo")
    network_parser.add_argument(
        "-k", type=_positive_int, default=NETWORK_SIZE, help="candidates per network"
    )
    network_parser.add_argument(
        "--store",
        help="network store to read from and add to; a named graph has its own",
    )

    status_parser = add_command("status", _cmd_status, "--data")
    status_parser.add_argument("--store", help="network store to report on")
    status_parser.add_argument(
        "--sizes", help="new folder for a table of every stored network's size"
    )

    add_command("jobs", _cmd_jobs)

    run_parser = add_command("run", _cmd_run, "--data")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--result", required=True, help="new folder for the result")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    return parser
