"""Look up vertices and edges by exact name. All vertices that share a name are matched."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from repoweave.model import Graph
from repoweave.operators.edges import named_edges
from repoweave.operators.overlaps import shared_groups
from repoweave.operators.skew import spread_join

Names = str | Iterable[str] | DataFrame | None


def filter_by_names(df: DataFrame, column: str, names: Names) -> DataFrame:
    """Return the rows whose ``column`` is in ``names``. Duplicate names do not duplicate rows.

    ``names`` is a string, an iterable, a DataFrame (with ``column`` or a single column), or None for all rows.
    """
    if names is None:
        return df
    if isinstance(names, DataFrame):
        names_df = (
            names.toDF(column) if len(names.columns) == 1 else names.select(column)
        )
        return spread_join(df, names_df.distinct(), column, "left_semi")
    return df.filter(
        col(column).isin([names] if isinstance(names, str) else list(names))
    )


def vertex_lookup(graph: Graph, label: str, names: Names) -> DataFrame:
    """Return ``(id, name, influence)`` for each ``label`` vertex whose name is in ``names``."""
    return filter_by_names(graph.named(label), "name", names).drop("label")


def out_edges_to(graph: Graph, label: str, sources: Names, targets: Names) -> DataFrame:
    """Return ``(source, target, weight)`` for each edge from ``sources`` to ``targets`` within a label."""
    src_vertices = vertex_lookup(graph, label, sources).selectExpr(
        "id AS src", "name AS source"
    )
    dst_vertices = vertex_lookup(graph, label, targets).selectExpr(
        "id AS dst", "name AS target"
    )
    return spread_join(
        spread_join(graph.edges, src_vertices, "src"), dst_vertices, "dst"
    ).select("source", "target", "weight")


def resolve_lookup_sources(graph: Graph, lookups: DataFrame) -> DataFrame:
    """Run a batch ``vertex_lookup`` on the source names in a table of saved lookups."""
    source_names = lookups.selectExpr(
        "lookup_id",
        "vertex_label AS label",
        "explode(array_distinct(source_names)) AS name",
    )
    return spread_join(source_names, graph.named(), ["label", "name"]).select(
        "lookup_id", "id", "name", "influence"
    )


def explode_lookup_names(lookups: DataFrame) -> DataFrame:
    """Return ``(lookup_id, label, side, name)`` for each lookup's distinct sources (side 0) and targets (side 1)."""
    return (
        lookups.selectExpr(
            "lookup_id",
            "vertex_label AS label",
            "posexplode(array(source_names, target_names))",
        )
        .selectExpr(
            "lookup_id", "label", "pos AS side", "explode(array_distinct(col)) AS name"
        )
        .filter("name IS NOT NULL")
    )


def execute_lookups(graph: Graph, lookups: DataFrame) -> DataFrame:
    """Run a batch ``out_edges_to`` on a table of saved lookups. Name lists may be of any length."""
    lookup_names = explode_lookup_names(lookups)
    matched_vertices = spread_join(
        graph.named(),
        lookup_names.select("label", "name").distinct(),
        ["label", "name"],
        "left_semi",
    )
    edges = named_edges(graph.edges, matched_vertices, "label").selectExpr(
        "struct(label, 0 AS side, source AS name) AS src",
        "struct(label, 1 AS side, target AS name) AS dst",
        "weight",
    )
    memberships = lookup_names.selectExpr(
        "struct(label, side, name) AS member", "lookup_id AS group"
    )
    return shared_groups(edges, memberships).selectExpr(
        "group AS lookup_id", "src.name AS source", "dst.name AS target", "weight"
    )
