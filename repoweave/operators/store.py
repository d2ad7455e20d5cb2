"""Persistent cache of networks, so that each is computed only once per graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from repoweave.model import KINDS, NETWORK_SIZE, Graph
from repoweave.operators.candidates import (
    NETWORK_KEY,
    in_neighbors,
    member_vertices,
    written_candidates,
)
from repoweave.operators.changes import touched_seeds
from repoweave.operators.edges import named_edges
from repoweave.operators.networks import build_networks_from_candidates, network_nest
from repoweave.operators.overlaps import join_edges_by_target_list
from repoweave.sources.scratch import materialize, releases_scratch, scratch_scope
from repoweave.sources.stored_table import StoredTable

_SCHEMA = """
    kind STRING, seed STRING, stored_run INT,
    nodes ARRAY<STRUCT<name: STRING, value: DOUBLE>>,
    edges ARRAY<STRUCT<source: STRING, target: STRING, weight: DOUBLE>>,
    node_count INT, edge_count INT
"""


class NetworkStore:
    """Table of nested networks keyed by ``(kind, seed)``. Seeds without a network are never stored.

    Each write is a numbered run with a single atomic commit, so an interrupted run leaves no partial state
    and is safe to retry. ``stored_run`` records which run wrote a network.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = NETWORK_SIZE):
        self._table = StoredTable(spark, path, _SCHEMA, NETWORK_KEY)
        self._k = k

    def read(self) -> DataFrame:
        """Return all stored networks."""
        return self._table.read()

    def add_missing(
        self, graph: Graph, requested_keys: DataFrame, run: int | None = None
    ) -> None:
        """Compute and append the networks for requested ``(kind, seed)`` keys that are not stored yet.

        ``run`` defaults to the next run number. The graph is not read if all keys are already stored,
        and the write is skipped if there is nothing to add.
        """
        next_run = self._next_run()
        with scratch_scope():
            missing_keys = materialize(self._missing(requested_keys))
            if (
                missing_keys.isEmpty()
                or (candidates := self._candidates(graph, missing_keys)).isEmpty()
            ):
                return
            run = run or next_run
            self._table.append(
                self._compute(graph, candidates, run), run=run, k=self._k
            )

    def fetch(self, graph: Graph, requested_keys: DataFrame) -> DataFrame:
        """Return the requested networks, first computing and storing any that are missing."""
        self.add_missing(graph, requested_keys)
        return self.read().join(
            requested_keys.select(*NETWORK_KEY).distinct(), NETWORK_KEY, "left_semi"
        )

    @releases_scratch
    def refresh(
        self, graph: Graph, changed_pairs: DataFrame, requested_keys: DataFrame
    ) -> DataFrame:
        """Incrementally update the store to match ``graph``, whose edges changed only in ``changed_pairs``.

        Only networks that a changed ``(src, dst)`` pair can affect are recomputed, and only those that differ
        are written. Returns ``(kind, seed, status, node_count, edge_count)`` for every network, old or new,
        where the status is 'added', 'removed', 'updated' or 'kept'.
        """
        existing, run = self.read(), self._next_run()
        affected_keys = materialize(
            _find_affected_networks(existing, graph, changed_pairs)
            .unionByName(self._missing(requested_keys))
            .distinct()
        )
        before = existing.join(affected_keys, NETWORK_KEY, "left_semi")
        changed = materialize(
            _diff_networks(
                before,
                self._compute(graph, self._candidates(graph, affected_keys), run),
            )
        )
        is_removed = col("status") == "removed"
        self._table.upsert(
            changed.filter(~is_removed),
            cleared=changed.filter(is_removed),
            run=run,
            k=self._k,
        )
        unchanged = existing.join(changed, NETWORK_KEY, "left_anti").withColumn(
            "status", lit("kept")
        )
        return (
            changed.unionByName(unchanged)
            .select(*NETWORK_KEY, "status", "node_count", "edge_count")
            .fillna(0)
        )

    def _missing(self, requested_keys: DataFrame) -> DataFrame:
        return (
            requested_keys.select(*NETWORK_KEY)
            .distinct()
            .join(self.read(), NETWORK_KEY, "left_anti")
        )

    def _candidates(self, graph: Graph, requested_keys: DataFrame) -> DataFrame:
        return written_candidates(in_neighbors(graph, KINDS, requested_keys), self._k)

    def _compute(self, graph: Graph, candidates: DataFrame, run: int) -> DataFrame:
        return network_nest(
            build_networks_from_candidates(graph, candidates)
        ).withColumn("stored_run", lit(run))

    def _next_run(self) -> int:
        metadata = self._table.notes()
        if metadata.get("k", self._k) != self._k:
            raise ValueError(
                f"{self._table.path} holds networks of {metadata['k']} candidates, not {self._k}"
            )
        return metadata.get("run", 0) + 1


def _diff_networks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed networks with their ``status`` and new content, which is null for removed networks."""
    status = expr("""
        CASE WHEN old_nodes IS NULL THEN 'added'
             WHEN nodes IS NULL THEN 'removed'
             WHEN nodes <> old_nodes OR sort_array(edges) <> sort_array(old_edges) THEN 'updated' END
    """)
    old = before.selectExpr(*NETWORK_KEY, "nodes AS old_nodes", "edges AS old_edges")
    compared = after.join(old, NETWORK_KEY, "full").select(
        *after.columns, status.alias("status")
    )
    return compared.filter("status IS NOT NULL")


def _find_affected_networks(
    stored_networks: DataFrame, graph: Graph, changed_pairs: DataFrame
) -> DataFrame:
    """Return the keys of stored networks with a changed edge into their seed or between two of their nodes."""
    pairs = changed_pairs.select("src", "dst").distinct()
    seed_matches = stored_networks.join(
        touched_seeds(graph, pairs), "seed", "left_semi"
    )
    nodes = stored_networks.selectExpr(
        *NETWORK_KEY, "nodes.name AS targets"
    ).withColumn("source", explode("targets"))
    node_matches = join_edges_by_target_list(
        nodes, named_edges(pairs, member_vertices(graph), "kind").distinct()
    )
    return seed_matches.select(*NETWORK_KEY).unionByName(
        node_matches.select(*NETWORK_KEY)
    )
