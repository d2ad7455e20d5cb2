"""Streaming jobs for the edge and repository change data capture (CDC) logs.

Each job stores the latest change per key in a ``ChangeTable`` and overlays it on the base snapshot at read
time. The snapshot is bucketed by key once, so each micro-batch scans only the buckets it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from repoweave.model import NETWORK_SIZE, Graph
from repoweave.operators.candidates import (
    get_incoming_edges,
    seed_vertices,
    top_candidates,
)
from repoweave.operators.changes import (
    EDGE_KEY,
    ChangeTable,
    changed_graph,
    edge_table,
    touched_seeds,
)
from repoweave.operators.edges import edges_between
from repoweave.operators.skew import spread_join
from repoweave.operators.status import (
    GRAPH_COUNT_NAMES,
    graph_counts,
    pivot_graph_counts,
)
from repoweave.sources.graphs import BucketedGraph
from repoweave.sources.pruning import BucketedCopy, prune_by_keys
from repoweave.sources.scratch import materialize, scratch_scope
from repoweave.sources.stored_table import StoredTable
from repoweave.streaming.job import StreamJob


class MergeRelationships(StreamJob):
    """Maintains the latest state of every changed ``(src, dst)`` pair, including deleted ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.pairs = edge_table(spark, f"{path}/pairs")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.merge(batch_df)

    def result(self) -> DataFrame:
        return self.pairs.rows.read().selectExpr(
            *EDGE_KEY,
            "live",
            "if(live, weight, NULL) AS weight",
            "change_id",
            "changed_at",
        )


class TrackTopDevelopers(StreamJob):
    """Maintains each repository's top ``k`` developer edges by weight.

    Seeds affected by a batch are re-ranked from all of their edges, because an edge that leaves the top ``k``
    may be replaced by one that is not in the stored list. Only developer-to-repository edges are bucketed.
    """

    def __init__(self, graph: Graph, path: str, k: int = NETWORK_SIZE):
        super().__init__(graph.spark, path)
        self.graph, self.k = graph, k
        self.pairs = edge_table(self.spark, f"{path}/pairs")
        self.lists = StoredTable(
            self.spark,
            f"{path}/lists",
            "seed STRING, pos INT, actor_login STRING, weight DOUBLE",
            key=["seed"],
        )

    def begin(self) -> None:
        with scratch_scope():
            if not self.lists.exists():
                actor_repo_graph = self.graph.with_edges(
                    materialize(edges_between(self.graph, "actor", "repo"))
                )
                BucketedGraph.of(actor_repo_graph, f"{self.path}/edges")
                self.lists.replace(
                    self._strongest(actor_repo_graph, seed_vertices(actor_repo_graph))
                )
        self.graph = BucketedGraph.of(self.graph, f"{self.path}/edges")

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        actor_repo_changes = materialize(
            edges_between(self.graph.with_edges(batch_df), "actor", "repo")
        )
        self.pairs.merge(actor_repo_changes, keep_unknown=False)
        targets = seed_vertices(
            self.graph, touched_seeds(self.graph, actor_repo_changes)
        )
        changes = prune_by_keys(self.pairs.rows.read(), targets.select("dst"))
        # Materialize because ranking scans the edges several times, and each scan would reapply the changes.
        updated_graph = self.graph.with_edges(
            materialize(changed_graph(self.graph.around(targets), changes).edges)
        )
        self.lists.upsert(self._strongest(updated_graph, targets), cleared=targets)

    def result(self) -> DataFrame:
        return self.lists.read()

    def _strongest(self, graph: Graph, targets: DataFrame) -> DataFrame:
        candidates = top_candidates(
            get_incoming_edges(graph, targets, ["developer"]), self.k
        )
        return candidates.withColumnRenamed("name", "actor_login")


class TrackGraphCounts(StreamJob):
    """Publishes the repository, developer and edge counts after each micro-batch of ``both_logs``.

    Counts are updated incrementally. Each key's delta is its new contribution minus its previous one, taken from
    its latest stored change or else from its snapshot rows. The counts are committed with the batch ID before
    the changes are stored, so a replayed batch is never double-counted.
    """

    def __init__(self, graph: Graph, path: str):
        super().__init__(graph.spark, path)
        self.graph = graph
        self.counts = StoredTable(
            self.spark,
            f"{path}/counts",
            "repo BIGINT, actor BIGINT, relationship BIGINT",
        )
        self.changed = {
            "repo": ChangeTable(self.spark, f"{path}/repos", "id BIGINT", ["id"]),
            "relationship": ChangeTable(
                self.spark, f"{path}/pairs", "src BIGINT, dst BIGINT", EDGE_KEY
            ),
        }
        self.snapshots: dict[str, BucketedCopy] = {}

    @staticmethod
    def both_logs(
        repo_changes: DataFrame, relationship_changes: DataFrame
    ) -> DataFrame:
        """Union the two change streams so that a single checkpoint covers both."""
        return repo_changes.withColumn("name", lit("repo")).unionByName(
            relationship_changes.withColumn("name", lit("relationship")),
            allowMissingColumns=True,
        )

    def begin(self) -> None:
        for name, df in (
            ("repo", self.graph.repos),
            ("relationship", self.graph.edges),
        ):
            key = self.changed[name].key
            self.snapshots[name] = BucketedCopy(
                df.select(*key), key, f"{self.path}/{name}_snapshot"
            )
        if not self.counts.exists():
            self.counts.replace(pivot_graph_counts(graph_counts(self.graph)), batch=-1)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes = {
            name: materialize(table.newer(batch_df.filter(col("name") == name)))
            for name, table in self.changed.items()
        }
        if self.counts.notes()["batch"] < batch_id:
            counts_df = self.counts.read().unpivot(
                [], GRAPH_COUNT_NAMES, "name", "count"
            )
            for name, changes in new_changes.items():
                counts_df = counts_df.unionByName(self._effects(name, changes))
            self.counts.replace(pivot_graph_counts(counts_df), batch=batch_id)
        for name, changes in new_changes.items():
            self.changed[name].rows.upsert(changes)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _effects(self, name: str, changes: DataFrame) -> DataFrame:
        """Return ``(name, count)`` delta rows that sum to the net change in the named count."""
        key = self.changed[name].key
        first_seen_keys = changes.filter("was_live IS NULL").select(*key)
        replaced_df = spread_join(
            self.snapshots[name].near(first_seen_keys),
            first_seen_keys,
            key,
            "left_semi",
        )
        deltas = changes.selectExpr(
            "int(live) - coalesce(int(was_live), 0) AS count"
        ).union(replaced_df.selectExpr("-1"))
        return deltas.withColumn("name", lit(name))
