"""Candidate selection for networks.

A *seed* is the name that a network is built around, and its *candidates* are its highest-weight incoming
edge rows. Vertices are identified by name, so those with the same name are merged. The limit applies to
rows, so parallel edges and self-loops count towards it. Every DataFrame has a ``kind`` column, which lets
a single pass over the edges serve both repository and developer networks.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from repoweave.functions.names import utf16_length
from repoweave.model import KINDS, MEMBER_LABELS, NETWORK_SIZE, Graph
from repoweave.operators.lookups import Names, filter_by_names
from repoweave.operators.skew import hub_join, build_join_prefilter, spread_join, top_k
from repoweave.sources.scratch import materialize

NETWORK_KEY = ["kind", "seed"]

# Spark sorts by a prefix of the first column, so the high-cardinality column goes first.
BY_SEED = ["seed", "kind"]

# Optional ``Namesakes.with_seed_keys``: ranks candidates by a numeric surrogate key to avoid shuffling seed names.
SeedKeys = Callable[[DataFrame], DataFrame] | None


def member_vertices(graph: Graph, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return ``(kind, id, name, influence)`` for the vertices that can appear in networks of the given kinds."""
    if not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"kinds must be some of {KINDS}, not {kinds!r}")
    per_kind = (
        graph.named(MEMBER_LABELS[kind]).withColumn("kind", lit(kind)).drop("label")
        for kind in kinds
    )
    return reduce(DataFrame.unionByName, per_kind)


def explode_by_kind(edges: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Replicate each edge once per distinct network ``kind``."""
    return edges.withColumn("kind", explode(lit(list(dict.fromkeys(kinds)))))


def seed_vertices(graph: Graph, seeds: Names = None, label: str = "repo") -> DataFrame:
    """Return ``(dst, seed, seed_influence)`` for the vertices that match the seed names.

    A seed DataFrame may include a ``kind`` column, which is preserved, to request different kinds for
    different seeds. Explicit seeds are materialized once resolved. With accurate size statistics, Spark
    can broadcast a small batch and filter edges during the scan instead of shuffling them all.
    """
    vertices = graph.named(label).selectExpr(
        "id AS dst", "name AS seed", "influence AS seed_influence"
    )
    if seeds is None:
        return vertices
    if isinstance(seeds, DataFrame) and "kind" in seeds.columns:
        return materialize(
            spread_join(vertices, seeds.select(*NETWORK_KEY).distinct(), "seed")
        )
    return materialize(filter_by_names(vertices, "seed", seeds))


def get_incoming_edges(
    graph: Graph,
    targets: DataFrame,
    kinds: Sequence[str] = KINDS,
    keys: SeedKeys = None,
) -> DataFrame:
    """Return ``in_neighbors`` for the given ``seed_vertices``, dropping most irrelevant edges before the shuffle."""
    sources = member_vertices(graph, kinds).withColumnRenamed("id", "src")
    target_key = ["kind", "dst"] if "kind" in targets.columns else ["dst"]
    edges = build_join_prefilter(targets.select(*target_key))(
        explode_by_kind(graph.edges, kinds), *target_key
    )
    edges = build_join_prefilter(sources.select("kind", "src"))(edges, "kind", "src")
    joined = hub_join(edges, sources, ["kind", "src"], like=graph.edges)
    joined = (
        keys(joined)
        if keys
        else hub_join(joined, targets, target_key, like=graph.edges)
    )
    return joined.select(
        *NETWORK_KEY, "name", "weight", "influence", "seed_influence", "src", "dst"
    )


def in_neighbors(
    graph: Graph,
    kinds: Sequence[str] = KINDS,
    seeds: Names = None,
    label: str = "repo",
    keys: SeedKeys = None,
) -> DataFrame:
    """Return ``(kind, seed, name, weight, influence, seed_influence, src, dst)`` per edge into a ``label`` seed.

    With ``keys``, ``seed`` holds surrogate keys, a few of which match no seed, until ``with_seed_names`` is applied.
    """
    targets = seed_vertices(graph, seeds, label)
    return get_incoming_edges(
        graph if seeds is None else graph.around(targets), targets, kinds, keys
    )


def with_seed_names(
    rows: DataFrame, targets: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Replace the surrogate key in ``seed`` with its name from ``seed_vertices``, dropping unmatched rows.

    The names are shuffled to match the partitioning of ``rows``.
    """
    names = targets if "kind" in targets.columns else explode_by_kind(targets, kinds)
    names = names.selectExpr(
        "dst AS seed", "kind", "seed AS _name", "array(seed_influence) AS _influence"
    )
    joined = rows.join(names.hint("merge"), BY_SEED).withColumn("seed", col("_name"))
    if "seed_influence" in rows.columns:
        joined = joined.withColumn(
            "seed_influence", coalesce("seed_influence", "_influence")[0]
        )
    return joined.select(*rows.columns)


def top_candidates(neighbors: DataFrame, k: int = NETWORK_SIZE) -> DataFrame:
    """Return each seed's top ``k`` ``in_neighbors`` rows by weight, with ``pos`` and ``names`` and ``ids`` arrays.

    NaN weights rank first and nulls last; ties are broken by name, then by ids.
    """
    return with_candidate_arrays(
        _rank_neighbors(neighbors, k), names="name", ids="src"
    ).drop("src")


def written_candidates(neighbors: DataFrame, k: int = NETWORK_SIZE) -> DataFrame:
    """Materialize ``top_candidates``, stored as one array per seed to avoid duplicating names."""
    members = sort_array(
        collect_list(
            struct("pos", "name", "weight", "influence", "seed_influence", "src")
        )
    )
    candidate_lists = materialize(
        _rank_neighbors(neighbors, k).groupBy(*BY_SEED).agg(members.alias("members"))
    )
    with_arrays = candidate_lists.selectExpr(
        "*", "members.name AS names", "members.src AS ids"
    )
    return with_arrays.select(*NETWORK_KEY, inline("members"), "names", "ids").drop(
        "src"
    )


def with_candidate_arrays(candidates: DataFrame, **columns: str) -> DataFrame:
    """Add arrays that collect the given columns over all of a seed's candidates, ordered by ``pos``."""
    ordered_window = Window.partitionBy(*BY_SEED).orderBy("pos")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return candidates.withColumns(
        {
            name: collect_list(column).over(unbounded_window)
            for name, column in columns.items()
        }
    )


def expand_candidate_lists(candidates: DataFrame) -> DataFrame:
    """Explode each seed's full candidate list to ``(kind, seed, pos, name, ids, given)``; ``given`` flags input rows."""
    first_rows = with_candidate_arrays(candidates, places="pos").filter(
        "pos = places[0]"
    )
    exploded = first_rows.selectExpr(
        *NETWORK_KEY, "ids", "places", "posexplode(names) AS (index, name)"
    )
    in_input_sql = "array_contains(places, index + 1) AS given"
    return exploded.selectExpr(
        *NETWORK_KEY, "index + 1 AS pos", "name", "ids", in_input_sql
    )


def group_by_network(rows: DataFrame) -> GroupedData:
    """Group rows by network for collecting. The aggregation sorts, which is fastest with a numeric leading key."""
    return rows.groupBy(xxhash64(*NETWORK_KEY), *NETWORK_KEY)


def is_first_name_occurrence() -> Column:
    """True for the first candidate with a given name in its seed's list."""
    return expr("array_position(names, name) = pos")


def is_member() -> Column:
    """True for a candidate that becomes a node: the first occurrence of its name, excluding the seed itself."""
    return is_first_name_occurrence() & expr("kind <> 'repo' OR name <> seed")


def dedupe_candidates(candidates: DataFrame, drop_seed: bool = True) -> DataFrame:
    """Keep the first candidate for each name. Duplicates still count towards the top-k limit."""
    return candidates.filter(is_member() if drop_seed else is_first_name_occurrence())


def get_subsequent_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``(kind, seed, pos, source, targets)``: each candidate but the last, with the distinct names after it."""
    return candidates.filter("pos < size(names)").selectExpr(
        *NETWORK_KEY,
        "pos",
        "name AS source",
        "array_distinct(slice(names, pos + 1, size(names))) AS targets",
    )


def name_length_guard(candidates: DataFrame) -> DataFrame:
    """Drop repository candidates whose position exceeds their name length plus one.

    Legacy charts drew no peer edges from these candidates. This rule exists to reproduce those charts.
    """
    return candidates.filter(
        (col("kind") != "repo") | (col("pos") <= utf16_length("name") + 1)
    )


def _rank_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    # The ids already determine the influence columns. Sorting by them anyway prevents column pruning
    # from giving each consumer a different projection, so all consumers can reuse one shuffle.
    order = [
        desc_nulls_last("weight"),
        "name",
        "src",
        "dst",
        "influence",
        "seed_influence",
    ]
    return top_k(neighbors, BY_SEED, order, k).drop("dst")
