"""Jobs that merge change logs into stored tables and report on the changes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from repoweave.functions.numbers import is_finite
from repoweave.operators import changes, coercion, turnover
from repoweave.operators.name_history import name_history
from repoweave.operators.repair import diff_edges
from repoweave.sources.graphs import read_graph
from repoweave.sources.scratch import new_scratch_path, materialize, releases_scratch
from repoweave.sources.stored_table import publish
from repoweave.sources.tables import read_table, table_path

FIRST_BATCH_UNTIL = datetime(2024, 3, 18, tzinfo=UTC)


def relationship_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_batch_until: datetime = FIRST_BATCH_UNTIL,
) -> DataFrame:
    """Merge the edge change log into a stored copy of the edges, in two batches split by arrival time."""
    table = changes.edge_table(
        spark, output or new_scratch_path(spark, "relationships")
    )
    table.start_from(read_table(spark, folder, "relationships"))
    change_log = read_table(spark, folder, "relationship_changes")
    in_first_batch = col("logged_at") < first_batch_until
    table.merge(change_log.filter(in_first_batch))
    table.merge(change_log.filter(~in_first_batch))
    return table.current()


def repo_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge created, renamed, rescored and deleted repositories into a stored copy of the repositories."""
    table = changes.RepoTable(spark, output or new_scratch_path(spark, "repos"))
    table.start_from(read_table(spark, folder, "repos"))
    table.merge(read_table(spark, folder, "repo_changes"))
    return table.current().drop("change_id")


def repo_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's name history (SCD type 2), for tracing networks stored under old names."""
    return name_history(
        read_table(spark, folder, "repos"), read_table(spark, folder, "repo_changes")
    )


def developer_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly counts of joined, departed and total developers per repository."""
    return turnover.compute_developer_turnover(
        read_graph(spark, folder), read_table(spark, folder, "relationship_changes")
    )


@releases_scratch
def export_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the changes needed to sync the text edge export, and quarantine rows that cannot be compared."""
    output = output or new_scratch_path(spark, "reconciliation")
    edges = read_table(spark, folder, "relationships")
    exported_edges = materialize(
        coercion.parse_edges(spark.read.parquet(table_path(folder, "edge_export")))
    )
    combined = exported_edges.withColumn("side", lit("old")).unionByName(
        edges.withColumn("side", lit("new")), True
    )
    publish(
        combined.filter(isnotnull("bad_field") | ~is_finite("weight")),
        f"{output}/set_aside",
    )
    return publish(
        diff_edges(coercion.filter_valid_edges(exported_edges), edges),
        f"{output}/changes",
    )
