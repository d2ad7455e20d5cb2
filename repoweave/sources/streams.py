"""Streaming sources for the request and change logs."""

import math

from pyspark.sql import DataFrame, SparkSession

from repoweave.sources.commits import CommitLog
from repoweave.sources.folders import Folder
from repoweave.sources.tables import SCHEMAS, read_table


def read_log_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the named log's Parquet files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay_log(
    spark: SparkSession, data_dir: str, name: str, staging_dir: str, batches: int = 3
) -> DataFrame:
    """Replay an archived log in roughly ``batches`` micro-batches to backfill a streaming job.

    The log is split into files under ``staging_dir`` only once, so a restarted job sees the same files.
    """
    commit_log = CommitLog(spark, f"{staging_dir}/{name}")
    if not commit_log.commits():
        df = read_table(spark, data_dir, name)
        commit_log.commit(
            "replace",
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / batches)
            ).parquet,
        )
    input_dir = commit_log.latest().path
    num_files = sum(
        entry.endswith(".parquet") for entry in Folder(spark, input_dir).names()
    )
    return read_log_stream(spark, input_dir, name, max(num_files // batches, 1))
