"""Tests for streaming jobs across stops and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from repoweave import read_graph
from repoweave.plans import streams_sql as sql
from repoweave.sources.pruning import BucketedCopy
from repoweave.sources.streams import read_log_stream, replay_log
from repoweave.sources.tables import SCHEMAS
from repoweave.streaming.changes import (
    MergeRelationships,
    TrackGraphCounts,
    TrackTopDevelopers,
)
from repoweave.streaming.requests import (
    CountRequests,
    SessionizeRequests,
    StoreRequestedNetworks,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.datasets import timestamp_at_minute, write_table
from tests.examples import make_log_rows

REQUESTS = ["network_requests"]
CHANGES = ["relationship_changes"]

JOBS = {
    "networks": (StoreRequestedNetworks, REQUESTS, sql.STREAM_NETWORK_STORE),
    "counts": (
        lambda graph, path: CountRequests(graph.repos, path),
        REQUESTS,
        sql.STREAM_REQUEST_COUNTS,
    ),
    "bursts": (
        lambda graph, path: SessionizeRequests(graph.spark, path),
        REQUESTS,
        sql.STREAM_REQUEST_BURSTS,
    ),
    "pairs": (
        lambda graph, path: MergeRelationships(graph.spark, path),
        CHANGES,
        sql.STREAM_RELATIONSHIP_MERGE,
    ),
    "developers": (TrackTopDevelopers, CHANGES, sql.STREAM_TOP_DEVELOPERS),
    "status": (TrackGraphCounts, ["repo_changes", *CHANGES], sql.STREAM_GRAPH_STATUS),
}


@pytest.mark.parametrize(("make_job", "logs", "statement"), JOBS.values(), ids=JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, folders, tmp_path, make_job, logs, statement
):
    data_dir = folders("awkward")
    processed_batch_ids = []

    def run_job(stop_after_first_batch):
        job = make_job(read_graph(spark, data_dir), tmp_path)
        original_on_batch = job.on_batch

        def process_and_record_batch(batch_df, batch_id):
            original_on_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if stop_after_first_batch:
                raise InterruptedError("stopped")

        job.on_batch = process_and_record_batch
        streams = [
            replay_log(spark, data_dir, log, tmp_path / "inbox", batches=2)
            for log in logs
        ]
        return job.catch_up(job.both_logs(*streams) if len(streams) > 1 else streams[0])

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(stop_after_first_batch=True)
    expected = run_sql(data_dir, statement)
    assert_tables_equal(
        run_job(stop_after_first_batch=False).select(expected.column_names).toArrow(),
        expected,
    )
    assert processed_batch_ids == [0, 0, 1]


def test_late_request_merges_sessions_and_redelivery_is_deduplicated(spark, tmp_path):
    def ingest_requests(file_stem, *requests):
        rows = [
            (
                request_id,
                timestamp_at_minute(minute),
                timestamp_at_minute(minute),
                "repo",
                "o",
                "hub",
            )
            for request_id, minute in requests
        ]
        write_table(
            tmp_path / "inbox" / f"{file_stem}.parquet", "network_requests", rows
        )
        stream = read_log_stream(spark, tmp_path / "inbox", "network_requests")
        return SessionizeRequests(spark, tmp_path / "job").catch_up(stream)

    assert ingest_requests("first", (1, 0), (2, 60), (3, 90.001)).count() == 3
    assert_rows_equal(
        ingest_requests("second", (4, 30), (2, 60)),
        [
            ("o/hub", timestamp_at_minute(0), timestamp_at_minute(60), 3),
            ("o/hub", timestamp_at_minute(90.001), timestamp_at_minute(90.001), 1),
        ],
    )


@pytest.mark.parametrize(
    "make_job", [StoreRequestedNetworks, TrackTopDevelopers, TrackGraphCounts]
)
def test_single_record_batch_reads_small_subset_of_snapshot(
    spark, make_graph, tmp_path, watch, make_job
):
    contribution_edges = [
        (5000 + (repo + n) % 500, repo, 1.0) for repo in range(2000) for n in range(10)
    ]
    graph = make_graph(
        [(n, f"o/r{n}", 1.0) for n in range(2000)],
        [(5000 + n, f"dev{n}") for n in range(500)],
        contribution_edges,
    )
    job = make_job(graph, tmp_path)
    job.begin()
    # Corrupt the original edges on purpose: from here on, the job must read only the bucketed copy.
    Path(graph.edges.inputFiles()[0].removeprefix("file://")).write_bytes(b"unreadable")

    read_row_counts = watch(BucketedCopy, "near", lambda df: df.count())
    change_df = spark.createDataFrame(
        make_log_rows((1, 0, "delete", 5007, 7, None)), SCHEMAS["relationship_changes"]
    )
    batch_df = change_df.selectExpr(
        "*",
        "0L AS id",
        "'relationship' AS name",
        "'developer' AS kind",
        "'o/r7' AS seed",
    )
    rows_before = job.result().collect()
    job.on_batch(batch_df, 0)
    assert 0 < sum(read_row_counts) <= 10 and sorted(job.result().collect()) != sorted(
        rows_before
    )


def test_bucketed_copy_reads_only_buckets_matching_keys(spark, tmp_path):
    bucketed_copy = BucketedCopy(
        spark.range(5000).selectExpr("id % 500 AS dst", "id"), ["dst"], tmp_path
    )
    pruned_df = bucketed_copy.near(spark.range(7, 8).toDF("dst"))
    (matching_bucket,) = {
        Path(name).parent.name
        for (name,) in pruned_df.select(input_file_name()).collect()
    }
    other_bucket_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != matching_bucket
    ]
    # Corrupt the other buckets on purpose, so that reading any of them fails.
    for path in other_bucket_files:
        path.write_bytes(b"unreadable")
    assert len(other_bucket_files) >= 15 and pruned_df.count() == 10
