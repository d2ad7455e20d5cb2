"""Streaming jobs that consume network requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros, when

from repoweave.functions.names import full_name
from repoweave.functions.times import floor_time, to_microseconds
from repoweave.model import KINDS, Graph
from repoweave.operators.requests import valid_requests
from repoweave.operators.skew import spread_join
from repoweave.operators.store import NetworkStore
from repoweave.sources.graphs import BucketedGraph
from repoweave.sources.stored_table import StoredTable
from repoweave.streaming.job import StreamJob


class StoreRequestedNetworks(StreamJob):
    """Adds each network of a static graph to a ``NetworkStore`` the first time it is requested."""

    def __init__(self, graph: Graph, path: str):
        super().__init__(graph.spark, path)
        self.graph = graph
        self.store = NetworkStore(self.spark, f"{path}/networks")

    def begin(self) -> None:
        self.graph = BucketedGraph.of(self.graph, f"{self.path}/edges")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return valid_requests(stream).select("kind", "seed")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add_missing(self.graph, batch)

    def result(self) -> DataFrame:
        return self.store.read()


class CountRequests(StreamJob):
    """Counts requests per UTC hour and kind, along with how many reference an unknown repository."""

    def __init__(self, repos: DataFrame, path: str):
        super().__init__(repos.sparkSession, path)
        self.names = repos.selectExpr("repo_name AS name", "true AS known")
        self.counts = StoredTable(
            self.spark,
            f"{path}/counts",
            "hour_start TIMESTAMP, kind STRING, requests BIGINT, unknown_repo BIGINT",
            key=["hour_start", "kind"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["request_id"]).select(
            floor_time("requested_at", timedelta(hours=1)).alias("hour_start"),
            when(col("kind").isin(*KINDS, "status"), col("kind"))
            .otherwise("other")
            .alias("kind"),
            full_name("owner", "repo").alias("name"),
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(self.counts, batch_id):
            return
        key_cols = self.counts.key
        counts_by_name = batch.groupBy(*key_cols, "name").count()
        known_names = spread_join(
            self.names, batch.select("name").distinct(), "name", "left_semi"
        ).distinct()
        batch_counts = spread_join(
            counts_by_name, known_names, "name", "left"
        ).selectExpr(
            *key_cols,
            "count AS requests",
            "if(name IS NOT NULL AND known IS NULL, count, 0) AS unknown_repo",
        )
        stored_counts = self.counts.read().join(
            batch.select(*key_cols).distinct(), key_cols, "left_semi"
        )
        totals = (
            batch_counts.unionByName(stored_counts)
            .groupBy(*key_cols)
            .sum("requests", "unknown_repo")
            .toDF(*batch_counts.columns)
        )
        self.counts.upsert(totals, batch=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class SessionizeRequests(StreamJob):
    """Groups each seed's requests into bursts (sessions), which end after more than ``gap`` of inactivity.

    Requests in the same tumbling window of length ``gap`` always belong to the same burst, so each batch
    is pre-aggregated by window. The number of rows sorted per seed then grows with elapsed time rather
    than request volume. The windows are merged with adjacent stored bursts, so a late-arriving request
    can merge two existing bursts.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self.gap = gap
        self.bursts = StoredTable(
            spark,
            f"{path}/bursts",
            "seed STRING, first_at TIMESTAMP, last_at TIMESTAMP, requests BIGINT",
            key=["seed", "first_at"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            valid_requests(stream)
            .dropDuplicates(["request_id"])
            .select("seed", "requested_at")
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(self.bursts, batch_id):
            return
        request_bursts = batch.selectExpr(
            "seed",
            "requested_at AS first_at",
            "requested_at AS last_at",
            "1L AS requests",
        )
        windowed_bursts = _merge_partial_bursts(
            request_bursts, floor_time("first_at", self.gap)
        )
        adjacent_bursts = self._bursts_near(batch)
        self.bursts.upsert(
            self._close_gaps(windowed_bursts.unionByName(adjacent_bursts)),
            cleared=adjacent_bursts,
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _bursts_near(self, batch: DataFrame) -> DataFrame:
        """Return the stored bursts within ``gap`` of the batch's time range for their seed."""
        time_ranges = batch.groupBy("seed").agg(
            (unix_micros(F.min("requested_at")) - to_microseconds(self.gap)).alias(
                "since"
            ),
            (unix_micros(F.max("requested_at")) + to_microseconds(self.gap)).alias(
                "until"
            ),
        )
        overlap_condition = (
            "unix_micros(last_at) >= since AND unix_micros(first_at) <= until"
        )
        return (
            self.bursts.read()
            .join(time_ranges, "seed")
            .filter(overlap_condition)
            .drop("since", "until")
        )

    def _close_gaps(self, partial_bursts: DataFrame) -> DataFrame:
        """Merge each seed's partial bursts that overlap or are at most ``gap`` apart."""
        seed_window = Window.partitionBy("seed").orderBy("first_at")
        previous_end = F.max("last_at").over(
            seed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = unix_micros("first_at") - unix_micros(
            previous_end
        ) > to_microseconds(self.gap)
        with_burst_ids = partial_bursts.withColumn("opens", is_new_burst).withColumn(
            "burst", count_if("opens").over(seed_window)
        )
        return _merge_partial_bursts(with_burst_ids, col("burst"))


def _merge_partial_bursts(partial_bursts: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate partial bursts into one ``(seed, first_at, last_at, requests)`` row per seed and group key."""
    merged = partial_bursts.groupBy("seed", group_key.alias("group")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
    )
    return merged.drop("group")


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Check whether the batch was already applied. Its ID is committed with the counts to prevent double counting."""
    return table.notes().get("batch", -1) >= batch_id
