"""Connected components for duplicate graphs, which have many small components and a few very large stars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoweave.llm.batches import Batches
from repoweave.operators.skew import spread_join, with_group_totals
from repoweave.sources.scratch import Trail


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for each non-root node of the ``(src, dst)`` edges; ``root`` is its component's minimum id.

    Each iteration runs a large-star and then a small-star step, which never increases the number of edges
    (Kiveris et al., 2014). Each task then compresses its local edges into stars. The loop ends when all
    edges form disjoint stars, which takes few iterations even for a long chain.
    """
    checkpoints = Trail(edges.sparkSession)
    stars = checkpoints.save(_compress_paths(edges.filter("src != dst"))).rows
    while True:
        adjacency = stars.selectExpr("stack(2, id, root, root, id) AS (id, other)")
        neighbour_bounds = adjacency.groupBy("id").agg(
            F.min("other").alias("low"), F.max("other").alias("high")
        )
        # Convergence check: in disjoint stars, a node with a smaller neighbour has no other neighbours.
        if neighbour_bounds.filter("low < id AND high > low").isEmpty():
            return stars.distinct()
        large_star = spread_join(
            adjacency.filter("other > id"), neighbour_bounds, "id"
        ).selectExpr("other AS id", "least(low, id) AS root")
        small_star = with_group_totals(large_star, "id", src=F.min("root"))
        stars = checkpoints.save(
            _compress_paths(
                small_star.selectExpr("src", "if(root = src, id, root) AS dst")
            )
        ).rows


def find_component_roots_local(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root ids and their roots for in-memory edges, like ``find_component_roots``."""
    ids, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def _compress_paths(edges: DataFrame) -> DataFrame:
    def compress_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, roots = find_component_roots_local(
                batch["src"].to_numpy(), batch["dst"].to_numpy()
            )
            yield pa.record_batch({"id": ids, "root": roots})

    return edges.mapInArrow(compress_batches, "id BIGINT, root BIGINT")
