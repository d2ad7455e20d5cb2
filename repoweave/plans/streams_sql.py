"""DuckDB SQL reference queries for the final state of the streaming jobs, computed over the full logs."""

from repoweave.plans.common_sql import (
    CHANGED_EDGES,
    CHANGED_REPOS,
    LAST_EDGE_CHANGES,
    NAMED_VERTICES,
    NETWORKS,
    REQUESTS,
    build_network_ctes,
    statement,
)

STREAM_NETWORK_STORE = statement(
    NETWORKS,
    REQUESTS,
    "SELECT kind, seed, nodes, edges, edge_count FROM nested SEMI JOIN wanted USING (kind, seed)",
)

STREAM_REQUEST_COUNTS = """
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
        if(r.kind IN ('repo', 'developer', 'status'), r.kind, 'other') AS kind, count(*) AS requests,
        count(owner || repo) FILTER (repo_name IS NULL) AS unknown_repo
    FROM (SELECT DISTINCT * FROM network_requests) r
    LEFT JOIN (SELECT DISTINCT repo_name FROM repos) ON repo_name = owner || '/' || repo
    GROUP BY 1, 2
"""

STREAM_REQUEST_BURSTS = statement(
    REQUESTS,
    """
    gaps AS (
        SELECT seed, requested_at,
            epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY seed ORDER BY requested_at) AS gap
        FROM requests
    )""",
    """
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY seed ORDER BY requested_at) AS burst FROM gaps
    )""",
    """
    SELECT seed, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests
    FROM numbered GROUP BY seed, burst
    """,
)

STREAM_RELATIONSHIP_MERGE = statement(
    LAST_EDGE_CHANGES,
    """
    SELECT src, dst, op = 'upsert' AS live, if(op = 'upsert', weight, NULL) AS weight, change_id, changed_at
    FROM last_changes
    """,
)

STREAM_TOP_DEVELOPERS = statement(
    NAMED_VERTICES,
    CHANGED_EDGES,
    build_network_ctes("changed_edges"),
    "SELECT seed, pos, name AS actor_login, weight FROM candidates WHERE kind = 'developer'",
)

STREAM_GRAPH_STATUS = statement(
    CHANGED_EDGES,
    CHANGED_REPOS,
    """
    SELECT (SELECT count(*) FROM changed_repos) AS repo, (SELECT count(*) FROM actors) AS actor,
        (SELECT count(*) FROM changed_edges) AS relationship
    """,
)
