"""Jobs that process the request log, maintain the network store, and report on both."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repoweave.model import Graph
from repoweave.operators import networks, requests, status
from repoweave.operators.changes import changed_graph, changed_repos, last_edge_changes
from repoweave.operators.named_graphs import NamedGraph
from repoweave.operators.store import NetworkStore
from repoweave.operators.suggestions import suggest_names
from repoweave.sources.documents import export_documents, read_documents
from repoweave.sources.graphs import publish_graph, read_graph
from repoweave.sources.scratch import new_scratch_path, materialize, releases_scratch
from repoweave.sources.stored_table import publish
from repoweave.sources.tables import read_table

FIRST_RUN_UNTIL = datetime(2024, 3, 18, tzinfo=UTC)


@releases_scratch
def network_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a JSON chart document for each requested network, or an error document if it has no data."""
    output = output or new_scratch_path(spark, "documents")
    requested_df = _load_requested_networks(spark, folder)
    nested_df = networks.network_nest(
        networks.build_networks(read_graph(spark, folder), seeds=requested_df)
    )
    export_documents(networks.network_json(nested_df, requested_df), output)
    return read_documents(spark, output)


def network_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node and edge counts of each requested network by its status report cache key."""
    return status.network_sizes(
        networks.network_counts(
            read_graph(spark, folder), seeds=_load_requested_networks(spark, folder)
        )
    )


def network_store(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_run_until: datetime = FIRST_RUN_UNTIL,
) -> DataFrame:
    """Load the network store in two runs: networks requested before ``first_run_until``, then any still missing."""
    graph = read_graph(spark, folder)
    request_log_df = _log(spark, folder)
    store = NetworkStore(spark, output or new_scratch_path(spark, "networks"))
    store.add_missing(
        graph,
        requests.wanted_networks(
            request_log_df.filter(col("requested_at") < first_run_until)
        ),
        run=1,
    )
    store.add_missing(graph, requests.wanted_networks(request_log_df), run=2)
    return store.read().drop("node_count")


@releases_scratch
def network_store_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the requested networks, apply the edge change log, and rewrite only the networks that changed."""
    graph = read_graph(spark, folder)
    requested_df = _load_requested_networks(spark, folder)
    store = NetworkStore(spark, output or new_scratch_path(spark, "networks"))
    store.add_missing(graph, requested_df)
    latest_changes_df = materialize(
        last_edge_changes(read_table(spark, folder, "relationship_changes"))
    )
    # Materialize the updated edges: the refresh scans them several times and would otherwise reapply the changes.
    return store.refresh(
        graph.with_edges(materialize(changed_graph(graph, latest_changes_df).edges)),
        latest_changes_df,
        requested_df,
    )


def graph_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the requested networks and their sizes, then return the graph counts and store totals."""
    graph = read_graph(spark, folder)
    output = output or new_scratch_path(spark, "status")
    store = NetworkStore(spark, f"{output}/networks")
    store.add_missing(graph, _load_requested_networks(spark, folder))
    publish(status.network_sizes(store.read()), f"{output}/network_sizes")
    return status.graph_status(graph, store.read())


def named_graph_service(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the snapshot and updated graphs, store the requested networks for each, and return both status reports."""
    snapshot = read_graph(spark, folder)
    root_path = output or new_scratch_path(spark, "named-graphs")
    updated_edges_df = changed_graph(
        snapshot, last_edge_changes(read_table(spark, folder, "relationship_changes"))
    ).edges
    updated_repos_df = changed_repos(
        snapshot.repos, read_table(spark, folder, "repo_changes")
    )
    publish_graph(snapshot, f"{root_path}/graphs", "snapshot")
    publish_graph(
        Graph(updated_repos_df, snapshot.actors, updated_edges_df),
        f"{root_path}/graphs",
        "current",
    )

    def publish_status_report(graph_name: str) -> DataFrame:
        named_graph = NamedGraph(spark, f"{root_path}/graphs", graph_name)
        named_graph.store.add_missing(
            named_graph.graph, _load_requested_networks(spark, folder)
        )
        return publish(
            named_graph.status(), f"{root_path}/reports/{graph_name}"
        ).select(lit(graph_name).alias("graph_name"), "*")

    return publish_status_report("snapshot").unionByName(
        publish_status_report("current")
    )


def seed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested network with its status report cache key."""
    return requests.seed_keys(_log(spark, folder))


def missing_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested networks with no data, distinguishing unknown repositories from those with no incoming edges."""
    return requests.missing_seeds(read_graph(spark, folder), _log(spark, folder))


def request_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cache misses, hits, errors and hit rate for network requests."""
    return requests.hit_rate(read_graph(spark, folder), _log(spark, folder))


def most_requested_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 most requested repositories per day, used to choose which networks to precompute."""
    return requests.most_requested_daily(_log(spark, folder))


def request_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest matching repository for each unknown name in the request log."""
    return suggest_names(
        read_graph(spark, folder), requests.valid_requests(_log(spark, folder))
    )


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "network_requests")


def _load_requested_networks(spark: SparkSession, folder: str) -> DataFrame:
    return requests.wanted_networks(_log(spark, folder))
