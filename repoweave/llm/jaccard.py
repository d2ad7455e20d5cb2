"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Representatives that share a signature are candidates. The smallest id with a given signature is its
   *pivot*, and all candidates with the same pivot form a *group*.
3. Each member is compared with its pivot. This takes linear time and resolves most groups, regardless of size.
4. In the remaining groups, members with too many unique shingles are pruned because they cannot match any
   other member. This eliminates groups that only share boilerplate.
5. The remaining members are partitioned into tiles of bounded size and compared by matrix multiplication.

There are no false negatives, no single task has to hold a large group, and candidate pairs are never enumerated.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    size,
    struct,
)

from repoweave.llm.batches import (
    Batches,
    list_array,
    split_text_batches,
    with_text_batch_columns,
)
from repoweave.llm.columns import temp_column_name, text_column
from repoweave.llm.linking import find_component_roots, find_component_roots_local
from repoweave.llm.repeats import find_duplicate_values
from repoweave.llm.signatures import PartEnum, shingle_sets
from repoweave.operators.skew import spread_join, with_group_totals
from repoweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

# Maximum number of ids to broadcast when filtering documents; larger sets use a sort-merge join.
_BROADCAST_IDS = 2_000_000

# Target weight of each side of a tile. A set's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT = 150_000
_SET_WEIGHT = 300
_COLUMNS_AT_ONCE = 4096


class JaccardJoin(NamedTuple):
    """Join result. ``members`` has one ``(doc_id, n_shingles, representative)`` row per document.

    ``links`` has one ``(src, dst, similarity)`` row per matching pair of representatives, with ``src < dst``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> JaccardJoin:
    """Find all pairs whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than ``width`` words is a single shingle. A null or blank text matches nothing and is its
    own representative. Rows with a null ``doc_id`` are excluded from matching, and rows that share a
    ``doc_id`` are treated as one document with the union of their matches.
    """
    search = _JaccardSearch(docs, width, threshold, tile_weight)
    members = search.groups.withColumn("part", col("id"))
    edges = search.pivot_links().unionByName(
        search.tile_links(members, spanning_only=False)
    )
    return JaccardJoin(
        search.members,
        edges.groupBy("src", "dst").agg(F.max("similarity").alias("similarity")),
    )


@releases_scratch
def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return the connected components of the ``jaccard_join`` graph as ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the smallest id in the component. Documents that are already connected are not
    compared, so a large cluster of near-duplicates takes linear time despite its quadratic number of edges.
    """
    search = _JaccardSearch(docs, width, threshold, tile_weight)
    duplicate_edges = search.members.selectExpr(
        "representative AS src", "doc_id AS dst"
    )
    initial_roots = find_component_roots(
        duplicate_edges.unionByName(search.pivot_links().select("src", "dst"))
    )
    spanning_edges = search.tile_links(
        _resolve_component_roots(search.groups, "id", initial_roots), spanning_only=True
    )
    merged_roots = find_component_roots(spanning_edges.select("src", "dst").distinct())
    components = _resolve_component_roots(
        _resolve_component_roots(search.members, "doc_id", initial_roots),
        "part",
        merged_roots,
    )
    return components.selectExpr("doc_id", "n_shingles", "part AS component_id")


@releases_scratch
def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per ``jaccard_components`` component, plus all rows with a null id."""
    components = jaccard_components(docs, width, threshold).filter("doc_id IS NOT NULL")
    id_counts = components.groupBy("doc_id", "component_id").count()
    duplicate_ids = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    row_col = temp_column_name()
    repeated_roots = _filter_by_ids(
        docs, duplicate_ids.filter("doc_id = component_id"), "semi"
    ).groupBy("doc_id")
    deduplicated_roots = repeated_roots.agg(
        max_by(struct("*"), text_column()).alias(row_col)
    ).select(f"{row_col}.*")
    return _filter_by_ids(docs, duplicate_ids, "anti").union(deduplicated_roots)


class _JaccardSearch:
    """Intermediate DataFrames shared by ``jaccard_join`` and ``jaccard_components``."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, tile_weight: int):
        if width < 1:
            raise ValueError(f"width must be at least 1, not {width}")
        scheme = PartEnum(Fraction(str(threshold)))
        self._threshold = scheme.threshold
        self._tile_weight = tile_weight
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_column().alias("text")
        )
        texts_with_id = texts.filter("doc_id IS NOT NULL")

        total_shingles = expr(
            "coalesce(sum(n_shingles) FILTER (WHERE doc_id = representative), 0)"
        )
        self.members = materialize(_assign_representatives(texts, width))
        expected_signatures = (
            self.members.agg(total_shingles).first()[0]
            * scheme.signatures_per_feature()
        )
        duplicate_ids = (
            self.members.groupBy("doc_id")
            .agg(expr("every(doc_id != representative) AS copy"))
            .filter("copy")
        )
        shared_signatures = find_duplicate_values(
            _filter_by_ids(texts_with_id, duplicate_ids, "anti"),
            expected_signatures,
            _make_shingle_mapper(width, scheme.signatures),
        )
        doc_signatures = materialize(
            shared_signatures.select("id", explode("values").alias("signature"))
        )
        pivots = with_group_totals(doc_signatures, "signature", pivot=F.min("id"))
        self.groups = materialize(
            pivots.filter("id != pivot").select("pivot", "id").distinct()
        )

        candidate_ids = self.groups.select(
            explode(array("pivot", "id")).alias("doc_id")
        ).distinct()
        sets_df = _filter_by_ids(texts_with_id, candidate_ids, "semi").mapInArrow(
            _make_shingle_mapper(width), "id BIGINT, values ARRAY<BIGINT>"
        )
        self._sets = materialize(sets_df)

    def pivot_links(self) -> DataFrame:
        """Return ``(src, dst, similarity)`` edges for members whose similarity to their pivot meets the threshold."""
        pairs = spread_join(self.groups, self._sets.toDF("pivot", "others"), "pivot")
        sizes = spread_join(pairs, self._sets, "id").selectExpr(
            "pivot",
            "id",
            "bigint(size(values)) + size(others) AS both",
            "explode(array(bigint(size(array_intersect(values, others))))) AS common",
        )
        matches = sizes.filter(
            _meets_jaccard_threshold(col("common"), col("both"), self._threshold)
        )
        return matches.selectExpr(
            "pivot AS src", "id AS dst", "common / (both - common) AS similarity"
        )

    def tile_links(self, members: DataFrame, spanning_only: bool) -> DataFrame:
        """Return the edges between components (``part``) of the ``(pivot, id, part)`` rows.

        With ``spanning_only``, each tile emits only enough edges to preserve connectivity.
        """
        unresolved = with_group_totals(
            members, "pivot", mixed=F.min("part") != F.max("part")
        ).filter("mixed")
        tile_assignments = _seats(
            materialize(self._linkable(materialize(unresolved.drop("mixed")))),
            self._tile_weight,
        )
        threshold = self._threshold

        def compare_tile(tile: pa.Table) -> pa.Table:
            src, dst, similarity = _find_similar_pairs_in_tile(tile, threshold)
            if spanning_only:
                dst, src = find_component_roots_local(src, dst)
                similarity = pa.nulls(len(src), pa.float64())
            return pa.table({"src": src, "dst": dst, "similarity": similarity})

        tiles = spread_join(tile_assignments, self._sets, "id").groupBy(
            "pivot", "row", "column"
        )
        return tiles.applyInArrow(
            compare_tile, "src BIGINT, dst BIGINT, similarity DOUBLE"
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match within their group, and add a ``weight`` column.

        Pruning uses an upper bound on similarity: the best possible match contains every shingle that the
        member shares with any other member, and has the group's minimum number of unique shingles.
        """
        sets_df = self._sets.join(members.select("id").distinct(), "id")
        sets_df, metrics = materialize_with_metrics(
            sets_df.withColumn("size", size("values")), shingles=F.sum("size")
        )
        shared_shingles = find_duplicate_values(
            sets_df.drop("size"), metrics["shingles"] or 0
        )
        counts = shared_shingles.selectExpr("id", "size(values) AS shared").unionByName(
            sets_df.drop("values"), True
        )
        counts = counts.groupBy("id").agg(
            F.sum("shared").alias("shared"), F.min("size").cast("long").alias("size")
        )
        member_counts = spread_join(members, materialize(counts), "id")
        member_bounds = with_group_totals(
            member_counts, "pivot", fewest_own=expr("greatest(min(size - shared), 0)")
        )
        candidates = member_bounds.filter(
            _meets_jaccard_threshold(
                col("shared"), expr("size + shared + fewest_own"), self._threshold
            )
        )
        return candidates.select(
            *members.columns, (col("size") + _SET_WEIGHT).alias("weight")
        )


def _assign_representatives(texts: DataFrame, width: int) -> DataFrame:
    def compute_fingerprints(batch: pa.Array) -> dict:
        sets = list(shingle_sets(batch, width))
        return {
            "n_shingles": list(map(len, sets)),
            "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
        }

    fingerprints = materialize(
        with_text_batch_columns(
            texts, compute_fingerprints, "n_shingles BIGINT, fingerprint BINARY"
        ).drop("text")
    )
    return with_group_totals(
        fingerprints, "fingerprint", first=F.min("doc_id")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0 AND doc_id IS NOT NULL, first, doc_id) AS representative",
    )


def _make_shingle_mapper(
    width: int, transform: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> Callable[[Batches], Batches]:
    """Build a batch mapper from documents to ``(id, values)`` that applies ``transform`` to each shingle set."""

    def map_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            values = [
                transform(shingles).view(np.int64)
                for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"id": batch["doc_id"], "values": list_array(values)})

    return map_batches


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Both join strategies keep a task's row order stable across retries."""
    ids, metrics = materialize_with_metrics(ids.select("doc_id"), count=count("*"))
    join_hint = "broadcast" if metrics["count"] <= _BROADCAST_IDS else "merge"
    return docs.join(ids.hint(join_hint), docs.doc_id == ids.doc_id, how)


def _resolve_component_roots(df: DataFrame, id_col: str, roots: DataFrame) -> DataFrame:
    """Set ``part`` to the component root of ``id_col``, falling back to the id itself if it has no edges."""
    joined = spread_join(df, roots.toDF(id_col, "root"), id_col, "left")
    return joined.withColumn("part", coalesce("root", id_col)).drop("root")


def _seats(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign ``(pivot, id, part, weight)`` rows to ``(pivot, row, column)`` tiles, each pairing two slices of a group.

    A group's heaviest component is marked ``settled`` if its weight exceeds ``tile_weight``. Its members are
    already connected, so they go into the last slices, which are not compared with each other.
    """
    component_weights = members.groupBy("pivot", "part").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("pivot").agg(
        expr("sum(weight) AS total"), expr("max(struct(weight, part)) AS top")
    )
    groups = groups.withColumn(
        "settled", expr(f"if(top.weight > {tile_weight}, top, NULL)")
    )
    layout = groups.filter("top.weight < total").selectExpr(
        "pivot",
        "settled.part AS settled",
        f"ceil((total - coalesce(settled.weight, 0)) / {tile_weight}) AS open_slices",
        f"ceil(coalesce(settled.weight, 0) / {tile_weight}) AS settled_slices",
    )
    slice_expr = "if(part = settled, open_slices + pmod(xxhash64(id), settled_slices), pmod(xxhash64(id), open_slices))"
    other_slices_expr = (
        "explode(sequence(0, open_slices + if(part = settled, 0, settled_slices) - 1))"
    )
    return (
        spread_join(members, layout, "pivot")
        .selectExpr(
            "pivot",
            "id",
            "part",
            f"{slice_expr} AS slice",
            f"{other_slices_expr} AS other",
        )
        .selectExpr(
            "pivot",
            "id",
            "part",
            "slice",
            "least(slice, other) AS row",
            "greatest(slice, other) AS column",
        )
    )


def _find_similar_pairs_in_tile(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the smaller component id, larger component id and similarity of each match between a tile's sides."""
    sides = [
        tile.filter(pc.equal(tile["slice"], tile[side])) for side in ("row", "column")
    ]
    left_sizes, right_sizes = (
        pc.list_value_length(side["values"]).to_numpy().astype(np.int64)
        for side in sides
    )
    left_components, right_components = (side["part"].to_numpy() for side in sides)
    features = [pc.list_flatten(side["values"]).to_numpy() for side in sides]
    distinct_features, counts = np.unique(
        pc.list_flatten(tile["values"]).to_numpy(), return_counts=True
    )
    shared_features = distinct_features[counts > 1]

    overlaps = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    for left, right in zip(
        _iter_incidence_blocks(features[0], left_sizes, shared_features),
        _iter_incidence_blocks(features[1], right_sizes, shared_features),
    ):
        overlaps += (left @ right.T).astype(np.int64)
    size_sums = left_sizes[:, None] + right_sizes
    matches = np.nonzero(
        _meets_jaccard_threshold(overlaps, size_sums, threshold)
        & (left_components[:, None] != right_components)
    )
    endpoints = left_components[matches[0]], right_components[matches[1]]
    return (
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        overlaps[matches] / (size_sums[matches] - overlaps[matches]),
    )


def _iter_incidence_blocks(
    features: np.ndarray, sizes: np.ndarray, column_features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary incidence matrix of sets against ``column_features``, one block of columns at a time."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    column_indices = (
        pc.index_in(features, pa.array(column_features)).fill_null(-1).to_numpy()
    )
    for start in range(0, len(column_features), _COLUMNS_AT_ONCE):
        matrix = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, len(column_features) - start)),
            np.float32,
        )
        in_block = (column_indices >= start) & (
            column_indices < start + _COLUMNS_AT_ONCE
        )
        matrix[row_indices[in_block], column_indices[in_block] - start] = 1
        yield matrix


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check the threshold with integer arithmetic, given the intersection size and the sum of both set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
