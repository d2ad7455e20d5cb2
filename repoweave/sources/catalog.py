"""Catalog table I/O for the ranking job. Table names are bound as identifiers, never interpolated into SQL."""

from pyspark.sql import DataFrame, SparkSession


def read_edge_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table or view whose first three columns are source, target and weight."""
    df = spark.table(table_name)
    require_edge_columns(df)
    return df


def require_edge_columns(df: DataFrame) -> None:
    """Raise ``ValueError`` if the DataFrame has fewer than the three columns an edge table needs."""
    if len(df.columns) < 3:
        raise ValueError(
            f"an edge table needs source, target and weight columns, but has only {df.columns}"
        )


def overwrite_table(df: DataFrame, table_name: str) -> None:
    """Create the table if it does not exist, then overwrite its data, matching columns by position.

    An existing table keeps its definition: column names, format, location and properties.
    """
    ddl = df.schema.toNullable().toDDL()
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({ddl}) USING parquet",
        {"name": table_name},
    )
    df.write.insertInto(table_name, overwrite=True)


def write_rank_table(ranks: DataFrame, table_name: str) -> None:
    """Overwrite the rank table with ``(id, pagerank)`` rows."""
    overwrite_table(ranks.select("id", "pagerank"), table_name)
