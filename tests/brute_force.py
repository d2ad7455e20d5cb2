"""Single-machine reference implementations used to validate the distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

AdjacencyMap = dict[int, set[int]]


def neighbours(edges: Iterable[tuple], directed: bool = False) -> AdjacencyMap:
    """Build adjacency sets, excluding self-loops."""
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        if src != dst:
            adjacency[src].add(dst)
            if not directed:
                adjacency[dst].add(src)
    return adjacency


def reachable(adjacency: AdjacencyMap, source: int) -> set[int]:
    """Return all vertices reachable from ``source``, including itself."""
    visited, stack = {source}, [source]
    while stack:
        unvisited = adjacency.get(stack.pop(), set()) - visited
        visited |= unvisited
        stack.extend(unvisited)
    return visited


def shortest_path_length(
    adjacency: AdjacencyMap, sources: set[int], targets: set[int]
) -> int | None:
    """Return the length of the shortest path from any source to any target, or None if there is no path."""
    visited, frontier, hops = set(sources), sources, 0
    while frontier and not frontier & targets:
        frontier = set().union(*(adjacency[vertex] for vertex in frontier)) - visited
        visited |= frontier
        hops += 1
    return hops if frontier else None


def spanning_forest(edges: list[tuple]) -> list[tuple]:
    """Return Kruskal's maximum spanning forest as ``(lower id, higher id, weight, smallest id in the tree)`` rows."""
    parent, forest_edges = {}, []

    def find_root(vertex):
        while vertex in parent:
            vertex = parent[vertex]
        return vertex

    for cost, low_id, high_id in sorted(
        (-weight, min(a, b), max(a, b)) for a, b, weight in edges
    ):
        min_root, max_root = sorted((find_root(low_id), find_root(high_id)))
        if min_root != max_root:
            parent[max_root] = min_root
            forest_edges.append((low_id, high_id, -cost))
    return [(*edge, find_root(edge[0])) for edge in forest_edges]


def pagerank(
    edges: list[tuple], reset_prob: float = 0.15, iterations: int = 200
) -> dict[int, float]:
    """Compute weighted PageRank, sending one message per edge row in each iteration."""
    ids, endpoints = np.unique([edge[:2] for edge in edges], return_inverse=True)
    (src, dst), weight = endpoints.reshape(-1, 2).T, np.array(
        [edge[2] for edge in edges], float
    )
    out_weights = np.bincount(src, weight, len(ids))
    has_in_edges = np.bincount(dst, minlength=len(ids)) > 0
    scores = np.ones(len(ids))
    with np.errstate(all="ignore"):
        for _ in range(iterations):
            contributions = np.bincount(
                dst, scores[src] * weight / out_weights[src], len(ids)
            )
            scores = np.where(
                has_in_edges, reset_prob + (1 - reset_prob) * contributions, scores
            )
    return dict(zip(ids.tolist(), scores.tolist(), strict=True))


def strong_components(ids: Iterable[int], edges: list[tuple]) -> list[tuple]:
    """Find strongly connected components as ``(id, component, size, closed)`` by intersecting ancestors and descendants."""
    successors = neighbours(edges, True)
    predecessors = neighbours(((dst, src) for src, dst, *_ in edges), True)
    rows = {}
    for vertex in sorted(ids):
        if vertex not in rows:
            descendants = reachable(successors, vertex)
            members = (
                descendants & reachable(predecessors, vertex)
                if len(descendants) > 1
                else descendants
            )
            rows |= {
                member: (member, vertex, len(members), members == descendants)
                for member in members
            }
    return list(rows.values())


def core_numbers(adjacency: AdjacencyMap) -> dict[int, int]:
    """Compute each vertex's core number by k-core peeling."""
    remaining, cores, k = (
        {vertex: set(adjacent) for vertex, adjacent in adjacency.items()},
        {},
        0,
    )
    while remaining:
        low_degree_vertices = [
            vertex for vertex, adjacent in remaining.items() if len(adjacent) <= k
        ]
        for vertex in low_degree_vertices:
            cores[vertex] = k
            for neighbour in remaining.pop(vertex):
                remaining[neighbour].discard(vertex)
        k += not low_degree_vertices
    return cores


def betweenness(adjacency: AdjacencyMap) -> dict[int, float]:
    """Compute exact betweenness centrality with Brandes' algorithm, normalised by the number of ordered pairs."""
    index = {vertex: i for i, vertex in enumerate(adjacency)}
    num_vertices = len(adjacency)
    src, dst = np.array(
        [
            (index[vertex], index[neighbour])
            for vertex in adjacency
            for neighbour in adjacency[vertex]
        ]
    ).T
    centrality = np.zeros(num_vertices)
    for source in range(num_vertices):
        path_counts = np.zeros(num_vertices)
        dependencies = np.zeros(num_vertices)
        levels = []
        path_counts[source] = 1
        while (frontier_mask := (path_counts > 0)[src] & (path_counts == 0)[dst]).any():
            levels.append((src[frontier_mask], dst[frontier_mask]))
            path_counts += np.bincount(
                dst[frontier_mask], path_counts[src[frontier_mask]], num_vertices
            )
        for parents, children in reversed(levels[1:]):
            dependencies += np.bincount(
                parents,
                path_counts[parents]
                / path_counts[children]
                * (1 + dependencies[children]),
                num_vertices,
            )
        centrality += dependencies / (num_vertices * (num_vertices - 1))
    return dict(zip(adjacency, centrality.tolist(), strict=True))


def modularity(edges: list[tuple], community: dict[int, int]) -> float:
    """Compute weighted, undirected modularity at resolution 1."""
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def louvain(edges: list[tuple]) -> dict[int, int]:
    """Detect communities with sequential Louvain, moving one vertex at a time."""
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    degree = {
        vertex: edge_weights.total() for vertex, edge_weights in adjacency.items()
    }
    community = {vertex: vertex for vertex in adjacency}
    volume = dict(degree)
    total_degree = sum(degree.values())
    moved = True
    while moved:
        moved = False
        for vertex, edge_weights in adjacency.items():
            volume[community[vertex]] -= degree[vertex]
            community_weights = Counter({community[vertex]: 1e-9})
            for neighbour, weight in edge_weights.items():
                community_weights[community[neighbour]] += weight * (
                    neighbour != vertex
                )
            _, best_label = max(
                (weight - degree[vertex] * volume[label] / total_degree, label)
                for label, weight in community_weights.items()
            )
            moved |= best_label != community[vertex]
            community[vertex] = best_label
            volume[best_label] += degree[vertex]
    if len(set(community.values())) == len(community):
        return community
    coarse_community = louvain(
        [(community[src], community[dst], weight) for src, dst, weight in edges]
    )
    return {vertex: coarse_community[label] for vertex, label in community.items()}


def cluster_cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squared distances to the centroids."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def kmeans_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Run k-means++ once to convergence and return its cost."""
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        squared_distances = (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).min(axis=1)
        )
        centroids.append(
            rng.choice(points, p=squared_distances / squared_distances.sum())
        )
    labels = None
    while True:
        new_labels = (
            ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return cluster_cost(points, labels)
        labels = new_labels
        centroids = [
            points[labels == label].mean(axis=0) for label in sorted(set(labels))
        ]
