"""Parquet tables with atomic replace, append and upsert operations."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from repoweave.sources.commits import Commit, CommitLog
from repoweave.sources.scratch import CODEC


class StoredTable:
    """A merge-on-read table whose write cost scales with the rows changed rather than the table size.

    Appends and upserts are written as deltas next to the latest full snapshot and merged on read. ``key`` lists
    the non-null columns that upserts match on; a key may have multiple rows. Every write accepts metadata as
    keyword arguments, such as a batch ID, which is committed atomically with its rows. Pending deltas
    slow down reads, so the table is compacted whenever their number reaches ``max_pending``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_pending: int = 32,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self._max_pending = max_pending
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._log = CommitLog(spark, self.path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._log.commits())

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata."""
        return self._log.notes()

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table does not exist. Later writes do not affect it."""
        commits = self._log.commits()
        if not commits:
            return self.spark.createDataFrame([], self._schema).limit(0)
        df = self._scan(commits)
        upserts = [commit for commit in commits if commit.action == "upsert"]
        if upserts:
            upserted_keys = (
                self._scan(upserts)
                .select(*self.key, "commit")
                .distinct()
                .alias("later")
            )
            is_superseded = [
                col(f"row.{column}") == col(f"later.{column}") for column in self.key
            ]
            is_superseded.append(col("row.commit") < col("later.commit"))
            df = (
                df.filter("_removed IS NULL")
                .alias("row")
                .join(upserted_keys, is_superseded, "left_anti")
            )
        return df.select(*self._schema.names)

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Replace the table's contents with ``df``."""
        self._log.commit(
            "replace",
            partial(self._typed(df).write.parquet, compression=CODEC),
            **metadata,
        )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df`` without modifying existing rows."""
        self._extend("append", self._typed(df), metadata)

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Delete existing rows whose key appears in ``df`` or ``cleared``, then insert ``df``."""
        if not self.key:
            raise ValueError("an upsert needs a table with key columns")
        df = self._typed(df)
        if cleared is not None:
            tombstones = cleared.select(*self.key, lit(True).alias("_removed"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._extend("upsert", df, metadata)

    def compact(self) -> None:
        """Write a new full snapshot. Older commit directories are no longer read and may be expired."""
        self.replace(self.read())

    def _extend(self, action: str, df: DataFrame, metadata: dict[str, Any]) -> None:
        self._log.commit(
            action, partial(df.write.parquet, compression=CODEC), **metadata
        )
        if (
            sum(commit.action != "replace" for commit in self._log.commits())
            >= self._max_pending
        ):
            self.compact()

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._ddl}, _removed BOOLEAN, commit INT"
        ).option("basePath", self.path)
        return reader.parquet(*(commit.path for commit in commits))

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names).to(self._schema)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored table at ``path`` with ``df`` and read it back."""
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
    table = StoredTable(df.sparkSession, path, schema)
    table.replace(df)
    return table.read()
