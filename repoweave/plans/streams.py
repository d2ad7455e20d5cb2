"""Streaming jobs that replay a data folder's archived logs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.sources.graphs import read_graph
from repoweave.sources.scratch import new_scratch_path
from repoweave.sources.streams import replay_log
from repoweave.sources.tables import read_table
from repoweave.streaming.changes import (
    MergeRelationships,
    TrackGraphCounts,
    TrackTopDevelopers,
)
from repoweave.streaming.job import StreamJob
from repoweave.streaming.requests import (
    CountRequests,
    SessionizeRequests,
    StoreRequestedNetworks,
)


def stream_network_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consume the request stream and store each network on its first request."""
    job = StoreRequestedNetworks(
        read_graph(spark, folder),
        output or new_scratch_path(spark, "streamed-networks"),
    )
    return job.catch_up(_replay(job, folder, "network_requests")).drop(
        "stored_run", "node_count"
    )


def stream_request_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly request counts by kind, including a count of requests for unknown repositories."""
    job = CountRequests(
        read_table(spark, folder, "repos"),
        output or new_scratch_path(spark, "request-counts"),
    )
    return job.catch_up(_replay(job, folder, "network_requests"))


def stream_request_bursts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each repository's requests by inactivity gap."""
    job = SessionizeRequests(spark, output or new_scratch_path(spark, "request-bursts"))
    return job.catch_up(_replay(job, folder, "network_requests"))


def stream_relationship_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Consume the edge change stream and upsert the latest state of each changed ``(src, dst)`` pair."""
    job = MergeRelationships(spark, output or new_scratch_path(spark, "changed-pairs"))
    return job.catch_up(_replay(job, folder, "relationship_changes"))


def stream_top_developers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each repository's top 30 developer edges by weight as edge changes arrive."""
    job = TrackTopDevelopers(
        read_graph(spark, folder), output or new_scratch_path(spark, "top-developers")
    )
    return job.catch_up(_replay(job, folder, "relationship_changes"))


def stream_graph_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain repository, developer and edge counts from the repository and edge change logs."""
    job = TrackGraphCounts(
        read_graph(spark, folder), output or new_scratch_path(spark, "graph-counts")
    )
    changes_df = job.both_logs(
        _replay(job, folder, "repo_changes"),
        _replay(job, folder, "relationship_changes"),
    )
    return job.catch_up(changes_df)


def _replay(job: StreamJob, folder: str, log_name: str) -> DataFrame:
    return replay_log(job.spark, folder, log_name, f"{job.path}/inbox")
