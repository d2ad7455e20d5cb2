"""Input tables and their declared schemas. Each is stored in a data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHANGE_METADATA_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP, logged_at TIMESTAMP, op STRING"
)
_REPO_SCHEMA = "id BIGINT, repo_name STRING, influence DOUBLE"
_EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"

SCHEMAS = {
    "repos": _REPO_SCHEMA,
    "actors": "id BIGINT, actor_login STRING",
    "relationships": _EDGE_SCHEMA,
    "network_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, logged_at TIMESTAMP, kind STRING, owner STRING, repo STRING"
    ),
    "edge_lookups": "lookup_id BIGINT, vertex_label STRING, source_names ARRAY<STRING>, target_names ARRAY<STRING>",
    "relationship_changes": f"{_CHANGE_METADATA_SCHEMA}, {_EDGE_SCHEMA}",
    "repo_changes": f"{_CHANGE_METADATA_SCHEMA}, {_REPO_SCHEMA}",
    "actor_reviews": "actor_id BIGINT, automated BOOLEAN",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table lazily with its declared schema. No files are opened until the DataFrame is used."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, or raise ``SchemaMismatch`` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)
