"""Chart document storage as gzipped JSON Lines, partitioned by kind and sorted by seed within each file."""

from pyspark.sql import DataFrame, SparkSession

from repoweave.sources.commits import CommitLog

_COLUMNS = ("kind", "seed", "node_count", "edge_count", "json")
_SCHEMA = "kind STRING, seed STRING, node_count INT, edge_count INT, json STRING"


def export_documents(documents: DataFrame, path: str) -> None:
    """Export documents to ``path``, atomically replacing any previous export."""
    writer = (
        documents.select(*_COLUMNS)
        .sortWithinPartitions("kind", "seed")
        .write.partitionBy("kind")
    )
    CommitLog(documents.sparkSession, path).commit(
        "replace", writer.option("compression", "gzip").json
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at ``path``."""
    reader = spark.read.schema(_SCHEMA).option("mode", "FAILFAST")
    return reader.json(CommitLog(spark, path).latest().path).select(*_COLUMNS)
