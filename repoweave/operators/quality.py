"""Data quality checks and profiling for a snapshot, to run before relying on its networks and scores."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from repoweave.functions.names import normalize_name
from repoweave.functions.numbers import finite_or_null, is_finite
from repoweave.model import Graph
from repoweave.operators.edges import (
    vertices_from_edges,
    with_endpoint_labels,
    with_endpoint_attributes,
)
from repoweave.operators.skew import spread_join, with_group_totals


def usability_report(graph: Graph) -> DataFrame:
    """Count total and unusable rows per table. Vertices with a null name and their edges appear in no network."""
    tables = [
        ("repo", graph.repos.selectExpr("repo_name IS NULL AS unusable")),
        ("actor", graph.actors.selectExpr("actor_login IS NULL AS unusable")),
        (
            "relationship",
            _flag_dangling_edges(graph.edges, graph.named()).selectExpr(
                "dangling AS unusable"
            ),
        ),
    ]
    counts = (
        df.selectExpr(
            f"'{name}' AS name",
            "count(*) AS row_count",
            "count_if(unusable) AS unusable_rows",
        )
        for name, df in tables
    )
    return reduce(DataFrame.unionByName, counts)


def graph_audit(graph: Graph) -> DataFrame:
    """Return ``(check_name, found)``, counting each type of defect that distorts networks or breaks PageRank."""
    vertex_stats = (
        graph.vertices()
        .groupBy("id")
        .agg(
            count("*").alias("rows"),
            count_if(isnull("name")).alias("nameless"),
            count_if((col("label") == "repo") & ~is_finite("influence")).alias(
                "unscored"
            ),
        )
    )
    endpoints = vertices_from_edges(graph.edges).withColumn("has_edge", lit(True))
    vertex_checks = _aggregate_checks(
        vertex_stats.join(endpoints, "id", "left"),
        null_name=col("nameless"),
        isolated_vertex=_row_count_if(isnull("has_edge")),
        id_in_both=col("rows") - 1,
        bad_influence=col("unscored"),
    )

    edge_counts = graph.edges.groupBy("src", "dst", "weight").agg(
        count("*").alias("rows")
    )
    pair_stats = edge_counts.groupBy("src", "dst").agg(
        F.sum("rows").alias("rows"),
        count("*").alias("weights"),
        F.sum(_row_count_if(~is_finite("weight"))).alias("bad"),
        F.sum(_row_count_if(finite_or_null("weight") <= 0)).alias("nonpositive"),
    )
    edge_checks = _aggregate_checks(
        _flag_dangling_edges(pair_stats, graph.vertices()),
        dangling_edge=_row_count_if(col("dangling")),
        self_loop=_row_count_if(col("src") == col("dst")),
        bad_weight=col("bad"),
        nonpositive_weight=col("nonpositive"),
        parallel_edge=col("rows") - 1,
        repeated_edge=col("rows") - col("weights"),
    )
    return vertex_checks.unionByName(edge_checks)


def edge_kind_summary(graph: Graph) -> DataFrame:
    """Summarise edge rows, pairs, reciprocal pairs and finite weights by source and target label.

    Both directions of a pair are aggregated under one key, so reciprocity needs no self-join. Endpoint labels are
    joined first, while the rows are narrow and can be sampled for skewed keys without any upstream computation.
    """

    def direction_stats(
        source_col: str, target_col: str, in_direction: Column
    ) -> Column:
        weight = when(in_direction, finite_or_null("weight"))
        return struct(
            col(source_col).alias("source_label"),
            col(target_col).alias("target_label"),
            count_if(in_direction).alias("edges"),
            bool_or(~in_direction).alias("reciprocal"),
            F.sum(weight).alias("total_weight"),
            F.max(weight).alias("max_weight"),
        )

    is_low_to_high = col("upward")
    canonical_edges = with_endpoint_labels(graph, graph.edges).selectExpr(
        "least(src, dst) AS low",
        "greatest(src, dst) AS high",
        "if(src <= dst, source_label, target_label) AS low_label",
        "if(src <= dst, target_label, source_label) AS high_label",
        "src <= dst AS upward",
        "weight",
    )
    directions = array(
        direction_stats("low_label", "high_label", is_low_to_high),
        direction_stats("high_label", "low_label", ~is_low_to_high),
    )
    undirected_pairs = canonical_edges.groupBy(
        "low", "high", "low_label", "high_label"
    ).agg(directions.alias("directions"))
    directed_pairs = undirected_pairs.select(inline("directions")).filter("edges > 0")
    return directed_pairs.groupBy("source_label", "target_label").agg(
        F.sum("edges").alias("edges"),
        count("*").alias("pairs"),
        count_if("reciprocal").alias("reciprocal_pairs"),
        F.sum("total_weight").alias("total_weight"),
        F.max("max_weight").alias("max_weight"),
    )


def duplicate_name_report(graph: Graph) -> DataFrame:
    """Return vertices with duplicate names within a label, exactly or ignoring case and surrounding spaces."""
    vertices = graph.named().select(
        "label", "id", "name", normalize_name("name").alias("folded_name")
    )
    duplicate_names = (
        vertices.groupBy("label", "folded_name")
        .agg(count("*").alias("same_folded"))
        .filter("same_folded > 1")
    )
    duplicate_vertices = spread_join(
        vertices, duplicate_names, ["label", "folded_name"]
    )
    report = with_group_totals(
        duplicate_vertices, ["label", "name"], same_name=count("*")
    )
    return report.select(
        "label", "id", "name", "folded_name", "same_name", "same_folded"
    )


def _flag_dangling_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    known_ids = vertices.selectExpr("id", "true AS known").distinct()
    return with_endpoint_attributes(edges, known_ids, "left").withColumn(
        "dangling", isnull("src_known") | isnull("dst_known")
    )


def _row_count_if(condition: Column) -> Column:
    return when(condition, col("rows"))


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(F.sum(defect_count).alias(name) for name, defect_count in checks.items())
    ).fillna(0)
    return totals.unpivot([], list(checks), "check_name", "found")
