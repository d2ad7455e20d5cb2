"""Read graphs from directories and catalogs, and publish them as named, versioned graphs."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from repoweave.model import Graph
from repoweave.sources.commits import CommitLog
from repoweave.sources.pruning import BucketedCopy
from repoweave.sources.tables import conform_to_schema, read_table, table_path

GRAPH_TABLES = ("repos", "actors", "relationships")


@dataclass(frozen=True)
class BucketedGraph(Graph):
    """A graph with a copy of its edges bucketed by target, for jobs that run many small lookups."""

    by_target: BucketedCopy

    @classmethod
    def of(cls, graph: Graph, path: str) -> "BucketedGraph":
        """Create a bucketed graph, writing the edge copy to ``path`` unless it already exists."""
        return cls(
            graph.repos,
            graph.actors,
            graph.edges,
            BucketedCopy(graph.edges, ["dst"], path),
        )

    def around(self, targets: DataFrame) -> Graph:
        return self.with_edges(self.by_target.near(targets))


def read_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read a graph from a data directory using the declared schemas."""
    return Graph(*(read_table(spark, data_dir, name) for name in GRAPH_TABLES))


def read_checked_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read a graph from an untrusted data directory, raising ``SchemaMismatch`` if a table fails validation."""
    return Graph(
        *(
            conform_to_schema(spark.read.parquet(table_path(data_dir, name)), name)
            for name in GRAPH_TABLES
        )
    )


def read_catalog_graph(spark: SparkSession, namespace: str) -> Graph:
    """Read a graph's three tables from a catalog namespace and validate their schemas."""
    return Graph(
        *(
            conform_to_schema(spark.table(f"{namespace}.{name}"), name)
            for name in GRAPH_TABLES
        )
    )


def publish_graph(graph: Graph, root: str, name: str) -> None:
    """Publish a new version of the named graph under ``root``, committing all three tables atomically."""

    def write_tables(data_dir: str) -> None:
        for table_name, df in zip(
            GRAPH_TABLES, (graph.repos, graph.actors, graph.edges), strict=True
        ):
            df.write.parquet(table_path(data_dir, table_name))

    _open_version_log(graph.spark, root, name).commit("replace", write_tables)


def open_graph(spark: SparkSession, root: str, name: str) -> Graph:
    """Read the latest published version of the named graph."""
    return read_graph(spark, get_published_folder(spark, root, name))


def get_published_folder(spark: SparkSession, root: str, name: str) -> str:
    """Return the data directory of the graph's latest version, or raise ``FileNotFoundError`` if there is none."""
    return _open_version_log(spark, root, name).latest().path


def _open_version_log(spark: SparkSession, root: str, name: str) -> CommitLog:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"a graph name consists of letters, digits, '_', '.' and '-', unlike {name!r}"
        )
    return CommitLog(spark, f"{root}/{name}")
