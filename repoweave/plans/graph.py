"""Jobs that load, repair, search and profile a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from repoweave.operators import edges, lookups, quality, status
from repoweave.operators.repair import repair_graph
from repoweave.sources.graphs import (
    open_graph,
    publish_graph,
    get_published_folder,
    read_checked_graph,
    read_graph,
)
from repoweave.sources.scratch import new_scratch_path, releases_scratch
from repoweave.sources.stored_table import publish
from repoweave.sources.tables import read_table, table_path


def graph_load(
    spark: SparkSession, folder: str, output: str | None = None, name: str = "main"
) -> DataFrame:
    """Validate a snapshot's schemas, publish it under ``name``, and count the published and unusable rows."""
    root = output or new_scratch_path(spark, "graphs")
    publish_graph(read_checked_graph(spark, folder), root, name)
    return quality.usability_report(open_graph(spark, root, name))


@releases_scratch
def graph_repair(
    spark: SparkSession, folder: str, output: str | None = None, name: str = "repaired"
) -> DataFrame:
    """Publish a cleaned graph without duplicate names or parallel edges, plus its id mapping and rejected rows."""
    root = output or new_scratch_path(spark, "repair")
    repair_result = repair_graph(read_checked_graph(spark, folder))
    publish(repair_result.rejects, f"{root}/{name}-rejects")
    publish(repair_result.mapping, f"{root}/{name}-mapping")
    publish_graph(repair_result.graph, root, name)

    def read_elements(table: str, *exprs: str) -> DataFrame:
        df = spark.read.parquet(
            table_path(get_published_folder(spark, root, name), table)
        )
        return df.selectExpr(*exprs, "input_rows").toDF(
            "element", "src", "dst", "name", "value", "input_rows"
        )

    return (
        read_elements("repos", "'repo'", "id", "id", "repo_name", "influence")
        .union(read_elements("actors", "'actor'", "id", "id", "actor_login", "NULL"))
        .union(read_elements("relationships", "'edge'", "src", "dst", "NULL", "weight"))
    )


def graph_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Union a validated snapshot's vertices and edges into one labelled table, for export to other graph tools."""
    graph = read_checked_graph(spark, folder)
    relationships = graph.edges.withColumn("label", lit("relationship"))
    return graph.vertices().unionByName(relationships, allowMissingColumns=True)


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repository, developer and edge counts, one row each."""
    return status.graph_counts(read_graph(spark, folder))


def graph_counts_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repository, developer and edge counts as a single row."""
    return status.pivot_graph_counts(graph_counts(spark, folder))


def vertex_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices that match the source names of each saved lookup."""
    return lookups.resolve_lookup_sources(
        read_graph(spark, folder), read_table(spark, folder, "edge_lookups")
    )


def out_edges_to(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges from the source names to the target names of each saved lookup."""
    return lookups.execute_lookups(
        read_graph(spark, folder), read_table(spark, folder, "edge_lookups")
    )


def vertices_from_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return every id that appears as an edge source or destination."""
    return edges.vertices_from_edges(read_table(spark, folder, "relationships"))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted and unweighted in-degree and out-degree of each vertex id."""
    return edges.vertex_degrees(read_table(spark, folder, "relationships"))


def undirected_edge_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Collapse duplicate, parallel and reciprocal edges into a stored table with one row per vertex pair."""
    undirected = edges.undirected_edges(read_table(spark, folder, "relationships"))
    return publish(undirected, output or new_scratch_path(spark, "undirected-edges"))


def graph_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues that distort networks or break PageRank."""
    return quality.graph_audit(read_graph(spark, folder))


def edge_kind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize edges by their endpoint labels, including how many are stored in both directions."""
    return quality.edge_kind_summary(read_graph(spark, folder))


def namesake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report vertices with duplicate names, which networks merge, or names that differ only by case or spaces."""
    return quality.duplicate_name_report(read_graph(spark, folder))
