"""Map vertices that share a name to a canonical key, without joining every edge to its endpoint names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from repoweave.model import Graph
from repoweave.operators.candidates import explode_by_kind, member_vertices
from repoweave.operators.skew import hub_join
from repoweave.sources.scratch import materialize_with_metrics

# Above this many duplicate-name vertices, use a shuffle join instead of a broadcast join.
_MOST_BROADCAST = 500_000


class DuplicateNameIndex:
    """Maps each network member to its canonical ``key``: the smallest id with the same kind and name.

    Only vertices whose key differs from their id are indexed, and only that index is joined to other rows.
    With ``of_seeds``, repositories are indexed even if they are not members of any of the ``kinds``.
    """

    def __init__(self, graph: Graph, kinds: Sequence[str], of_seeds: bool = False):
        indexed_kinds = [*kinds, "repo"] if of_seeds and "repo" not in kinds else kinds
        vertices = member_vertices(graph, indexed_kinds)
        self._kinds = list(kinds)
        names = vertices.groupBy("kind", "name").agg(
            F.min("id").alias("key"), count("*").alias("bearers")
        )
        duplicate_names, metrics = materialize_with_metrics(
            names.filter("bearers > 1"), bearers=F.sum("bearers")
        )
        self._few = (metrics["bearers"] or 0) <= _MOST_BROADCAST
        remapped = self._join(
            vertices, duplicate_names, ["kind", "name"], "inner"
        ).filter("id <> key")
        by_kind = expr("map_from_entries(collect_set(struct(kind, key))) AS by_kind")
        keys, metrics = materialize_with_metrics(
            remapped.groupBy("id").agg(by_kind, F.max("influence").alias("own")),
            ids=count("*"),
        )
        self._few = metrics["ids"] <= _MOST_BROADCAST
        self._keys = keys.drop("own")
        self._seeds = keys.selectExpr(
            "id AS dst", "by_kind['repo'] AS key", "array(own) AS own"
        ).dropna()

    def with_keys(self, members: DataFrame) -> DataFrame:
        """Add the canonical ``key`` to rows ``(kind, id, ...)``."""
        joined = self._join(members, self._keys, ["id"], "left")
        return joined.selectExpr(*members.columns, "coalesce(by_kind[kind], id) AS key")

    def with_seed_keys(self, edges: DataFrame) -> DataFrame:
        """Add the canonical key of each edge's ``dst`` repository as ``seed``.

        ``dst`` and ``seed_influence`` (a single-element array) are null unless ``dst`` differs from its key.
        """
        return self._join(edges, self._seeds, ["dst"], "left").selectExpr(
            *(column for column in edges.columns if column != "dst"),
            # Keep seed non-nullable so joins push down no null filter and their plans can reuse its shuffle.
            "coalesce(key, dst, 0L) AS seed",
            "if(key IS NULL, NULL, dst) AS dst",
            "own AS seed_influence",
        )

    def bearers(self, keys: DataFrame) -> DataFrame:
        """Return the ``id`` of every vertex that maps to one of the given ``key`` values."""
        id_to_key = self._keys.selectExpr("id", "explode(map_values(by_kind)) AS key")
        return id_to_key.join(keys, "key", "left_semi").select("id").union(keys)

    def pooled(self, edges: DataFrame) -> DataFrame:
        """Return ``(only_for, src, dst, weight)`` per edge and kind (``only_for``), with endpoints mapped to keys."""
        joined = self._join(
            edges,
            self._keys.selectExpr("id AS src", "map_entries(by_kind) AS sources"),
            ["src"],
            "left",
        )
        joined = self._join(
            joined, self._keys.toDF("dst", "targets"), ["dst"], "left", like=edges
        )
        return explode_by_kind(joined, self._kinds).selectExpr(
            "kind AS only_for",
            "coalesce(map_from_entries(sources)[kind], src) AS src",
            "coalesce(targets[kind], dst) AS dst",
            "weight",
        )

    def _join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: list[str],
        how: str,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Broadcast a small ``lookup``, else use a salted join. Salting hashes ``df``, so it must have no map columns."""
        return (
            df.join(broadcast(lookup), on, how)
            if self._few
            else hub_join(df, lookup, on, how, like)
        )
