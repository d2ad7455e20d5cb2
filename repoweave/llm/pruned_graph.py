"""A NumPy implementation of the Vamana graph index (Subramanya et al., 2019) for the vectors of one shard.

Search and pruning process points in batches, so every step is vectorized.
"""

from typing import NamedTuple

import numpy as np

NO_EDGE = -1

_NUM_ENTRY_POINTS = 32
_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4


class PrunedGraph(NamedTuple):
    """A directed graph's adjacency lists, padded with ``NO_EDGE``, and its search entry points."""

    edges: np.ndarray
    entries: np.ndarray


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float, seed: int = 0
) -> PrunedGraph:
    """Build the graph by inserting non-zero vectors in batches that grow with the graph.

    For each new point, a beam search finds candidate neighbours, ``robust_prune`` selects among them, and
    reverse edges are added. Every point is reachable from the entry points.
    """
    order = _insertion_order(points, seed)
    # Allocate twice the degree per row so that reverse edges only occasionally trigger pruning.
    edges = np.full((len(points), 2 * degree), NO_EDGE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = order[
            num_inserted : num_inserted + min(_BATCH_SIZE, 1 + num_inserted // 4)
        ]
        candidates = beam_search(
            PrunedGraph(edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)]),
            points,
            points[new_ids],
            beam,
        )[1]
        edges[new_ids, :degree] = robust_prune(
            points, new_ids, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_ids, degree, alpha)
        num_inserted += len(new_ids)
    return PrunedGraph(
        edges, _add_unreachable_entry_points(edges, order[:_NUM_ENTRY_POINTS])
    )


def beam_search(
    graph: PrunedGraph, points: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each query, the top ``beam`` points found by inner product and all expanded points.

    Both arrays are padded with ``NO_EDGE``. A search ends when every point in its beam has been expanded.
    """
    beam_ids = np.full((len(queries), beam), NO_EDGE, np.int32)
    scores = np.full(beam_ids.shape, -np.inf, points.dtype)
    pending = np.zeros(beam_ids.shape, bool)
    # ``visited`` has one row per query, each with a leading sentinel cell for NO_EDGE.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, 0] = visited[:, graph.entries + 1] = True
    visited = visited.ravel()
    row_starts = np.arange(len(queries))[:, None] * (len(points) + 1) + 1

    active, expanded = np.arange(len(queries)), []
    candidates = np.tile(graph.entries, (len(queries), 1))
    candidate_scores = queries @ points[graph.entries].T
    while True:
        merged_scores = np.hstack((scores[active], candidate_scores))
        top_k = (
            np.argsort(-merged_scores, axis=1)[:, :beam]
            + np.arange(len(active))[:, None] * merged_scores.shape[1]
        )
        scores[active], beam_ids[active] = merged_scores.take(top_k), np.hstack(
            (beam_ids[active], candidates)
        ).take(top_k)
        pending[active] = np.hstack((pending[active], candidates != NO_EDGE)).take(
            top_k
        )
        active = active[pending[active].any(axis=1)]
        if not len(active):
            return beam_ids, _to_padded_matrix(
                *map(np.concatenate, zip(*expanded)), len(queries)
            )

        query_ids, point_ids = [], []
        for _ in range(_EXPANSION_BATCH_SIZE):
            slots = pending[active].argmax(axis=1)
            has_pending = pending[active, slots]
            rows = active[has_pending]
            slots = slots[has_pending]
            pending[rows, slots] = False
            expanded.append((rows, beam_ids[rows, slots]))
            neighbours = graph.edges[beam_ids[rows, slots]]
            flat_indices = (row_starts[rows] + neighbours).ravel()
            unvisited = np.flatnonzero(~visited.take(flat_indices))
            visited[flat_indices[unvisited]] = True
            query_ids.append(rows[unvisited // neighbours.shape[1]])
            point_ids.append(neighbours.take(unvisited))
        query_ids = np.concatenate(query_ids)
        point_ids = np.concatenate(point_ids)
        products = _rowwise_inner_products(queries, query_ids, points, point_ids)
        improved = np.flatnonzero(products > scores[:, -1][query_ids])
        selected = _to_padded_matrix(query_ids[improved], improved, len(queries))[
            active
        ]
        candidates = np.append(point_ids, NO_EDGE)[selected]
        candidate_scores = np.append(products, points.dtype.type(-np.inf))[selected]


def robust_prune(
    points: np.ndarray,
    node_ids: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, in descending order of inner product.

    A candidate is pruned once a selected neighbour is ``alpha`` times closer to it than the node is, after
    L2 normalization. An ``alpha`` above 1 relaxes the rule, which keeps some long edges and shortens searches.
    """
    rows = np.arange(len(node_ids))
    vectors = points.take(candidates, axis=0)
    node_vectors = points[node_ids, None]
    scores = np.where(candidates == NO_EDGE, -np.inf, (node_vectors @ vectors.mT)[:, 0])
    vectors = _l2_normalize(vectors)
    node_vectors = _l2_normalize(node_vectors)
    # For unit vectors, half the squared distance is 1 minus the inner product.
    occludes = vectors @ vectors.mT >= 1 - (1 - node_vectors @ vectors.mT) / alpha**2
    selected = np.full((len(node_ids), degree), NO_EDGE, np.int32)
    for slot in range(min(degree, candidates.shape[1])):
        best = scores.argmax(axis=1)
        selected[:, slot] = np.where(
            scores[rows, best] > -np.inf, candidates[rows, best], NO_EDGE
        )
        scores[occludes[rows, best]] = scores[rows, best] = -np.inf
    return selected


def _insertion_order(points: np.ndarray, seed: int) -> np.ndarray:
    """Return a random order with the entry points first, spread out so searches do not all get stuck in one cluster."""
    unit_vectors = _l2_normalize(points)
    order = np.random.default_rng(seed).permutation(len(points))
    max_similarity = np.full(len(points), -np.inf)
    entry_points = [order[0]]
    while len(entry_points) < min(_NUM_ENTRY_POINTS, len(points)):
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[entry_points[-1]]
        )
        max_similarity[entry_points[-1]] = np.inf
        entry_points.append(max_similarity.argmin())
    return np.append(entry_points, order[~np.isin(order, entry_points)]).astype(
        np.int32
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("...i,...i->...", vectors, vectors)
    return (
        vectors
        * np.maximum(squared_norms, np.finfo(squared_norms.dtype).tiny)[..., None]
        ** -0.5
    )


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    sources, slots = np.nonzero(edges[new_ids] != NO_EDGE)
    targets, target_indices = np.unique(
        edges[new_ids[sources], slots], return_inverse=True
    )
    merged = np.hstack(
        (
            edges[targets],
            _to_padded_matrix(target_indices, new_ids[sources], len(targets)),
        )
    )
    merged = np.sort(merged, axis=1)[:, ::-1]
    overflow_rows = np.flatnonzero(merged[:, edges.shape[1]] != NO_EDGE)
    for batch in np.array_split(overflow_rows, len(overflow_rows) // _BATCH_SIZE + 1):
        merged[batch, :degree] = robust_prune(
            points, targets[batch], merged[batch], degree, alpha
        )
        merged[batch, degree:] = NO_EDGE
    edges[targets] = merged[:, : edges.shape[1]]


def _add_unreachable_entry_points(
    edges: np.ndarray, entry_points: np.ndarray
) -> np.ndarray:
    """Extend the entry points with any points that pruning has made unreachable."""
    visited = np.zeros(len(edges), bool)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[(frontier != NO_EDGE) & ~visited[frontier]]
    return np.append(entry_points, np.flatnonzero(~visited)).astype(np.int32)


def _to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Group values by row index into a matrix with ``num_rows`` rows, padded with ``NO_EDGE``."""
    row_sizes = np.bincount(row_indices, minlength=num_rows)
    matrix = np.full((num_rows, row_sizes.max()), NO_EDGE, np.int32)
    matrix[np.arange(row_sizes.max()) < row_sizes[:, None]] = values[
        row_indices.argsort(kind="stable")
    ]
    return matrix


def _rowwise_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of the given row pairs, in chunks that fit in the CPU cache."""
    products = np.empty(len(left_rows), right.dtype)
    for start in range(0, len(products), 1024):
        chunk = slice(start, start + 1024)
        products[chunk] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], axis=0),
            right.take(right_rows[chunk], axis=0),
        )
    return products
