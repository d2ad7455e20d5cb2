"""DuckDB SQL reference queries for the request jobs."""

from repoweave.plans.common_sql import (
    CHANGED_EDGES,
    CHANGED_REPOS,
    NETWORKS,
    REQUESTS,
    normalize_name_sql,
    build_network_ctes,
    statement,
)

_STORED_NETWORKS = f"{NETWORKS},{REQUESTS}, stored AS (SELECT * FROM nested SEMI JOIN wanted USING (kind, seed))"
_CACHE_KEY = "if(kind = 'repo', 'RepoService_RepoNetwork_', 'RepoService_DeveloperNetwork_') || seed"

NETWORK_SIZES = statement(
    _STORED_NETWORKS,
    f"SELECT {_CACHE_KEY} AS cache_key, node_count AS nodes, edge_count AS edges FROM stored",
)

NETWORK_STORE = statement(
    _STORED_NETWORKS,
    """
    SELECT kind, seed, if(first_at < TIMESTAMPTZ '2024-03-18 00:00:00+00', 1, 2) AS stored_run, nodes, edges, edge_count
    FROM stored JOIN (SELECT kind, seed, min(requested_at) AS first_at FROM requests GROUP BY ALL) USING (kind, seed)
    """,
)

NETWORK_STORE_REFRESH = statement(
    _STORED_NETWORKS,
    CHANGED_EDGES,
    build_network_ctes("changed_edges", "new_"),
    """
    SELECT kind, seed,
        CASE WHEN o.nodes IS NULL THEN 'added'
             WHEN n.nodes IS NULL THEN 'removed'
             WHEN (o.nodes, list_sort(o.edges)) IS NOT DISTINCT FROM (n.nodes, list_sort(n.edges)) THEN 'kept'
             ELSE 'updated' END AS status,
        coalesce(n.node_count, 0) AS node_count, coalesce(n.edge_count, 0) AS edge_count
    FROM stored o FULL JOIN (SELECT * FROM new_nested SEMI JOIN wanted USING (kind, seed)) n USING (kind, seed)
    """,
)

GRAPH_STATUS = statement(
    _STORED_NETWORKS,
    """
    SELECT (SELECT count(*) FROM repos) AS repo, (SELECT count(*) FROM actors) AS actor,
        (SELECT count(*) FROM relationships) AS relationship, count(*) AS stored_networks,
        coalesce(sum(node_count), 0)::BIGINT AS stored_nodes, coalesce(sum(edge_count), 0)::BIGINT AS stored_edges
    FROM stored
    """,
)


def _status_report_sql(
    graph_name: str, repos_table: str, edges_table: str, networks_table: str
) -> str:
    return f"""
    SELECT '{graph_name}' AS graph_name, {_CACHE_KEY} AS entry, NULL::BIGINT AS row_count, node_count AS nodes, edge_count AS edges
    FROM {networks_table} SEMI JOIN wanted USING (kind, seed)
    UNION ALL SELECT '{graph_name}', 'repo', count(*), NULL, NULL FROM {repos_table}
    UNION ALL SELECT '{graph_name}', 'actor', count(*), NULL, NULL FROM actors
    UNION ALL SELECT '{graph_name}', 'relationship', count(*), NULL, NULL FROM {edges_table}"""


NAMED_GRAPH_SERVICE = statement(
    _STORED_NETWORKS,
    CHANGED_EDGES,
    CHANGED_REPOS,
    """
    new_named AS (
        SELECT * FROM (
            SELECT 'repo' AS kind, id, repo_name AS name, influence FROM changed_repos
            UNION ALL SELECT 'developer', id, actor_login, NULL FROM actors
        ) WHERE name IS NOT NULL
    )""",
    build_network_ctes("changed_edges", "new_", "new_named"),
    f"""{_status_report_sql("snapshot", "repos", "relationships", "nested")}
    UNION ALL {_status_report_sql("current", "changed_repos", "changed_edges", "new_nested")}""",
)

SEED_KEYS = statement(
    REQUESTS, f"SELECT kind, seed, {_CACHE_KEY} AS cache_key FROM wanted"
)

MISSING_SEEDS = statement(
    NETWORKS,
    REQUESTS,
    """
    SELECT kind, seed, 'No valid data' AS error, EXISTS (FROM repos WHERE repo_name = seed) AS known_repo, requests
    FROM (SELECT kind, seed, count(*) AS requests FROM requests GROUP BY ALL) ANTI JOIN incoming USING (kind, seed)
    """,
)

REQUEST_HIT_RATE = statement(
    NETWORKS,
    REQUESTS,
    """
    outcomes AS (
        SELECT request_day, kind, EXISTS (FROM incoming i WHERE i.kind = r.kind AND i.seed = r.seed) AS found,
            row_number() OVER (PARTITION BY kind, seed ORDER BY requested_at, request_id) AS nth
        FROM requests r
    )""",
    """
    SELECT request_day, kind, count(*) FILTER (NOT found) AS errors, count(*) FILTER (found AND nth = 1) AS computed,
        count(*) FILTER (found AND nth > 1) AS hits, hits / count(*) AS hit_rate
    FROM outcomes GROUP BY request_day, kind
    """,
)

MOST_REQUESTED_DAILY = statement(
    REQUESTS,
    "daily AS (SELECT request_day, seed, count(*) AS requests FROM requests GROUP BY ALL)",
    """
    SELECT d.request_day, (row_number() OVER (PARTITION BY d.request_day ORDER BY d.requests DESC, d.seed))::INT AS pos,
        d.seed, d.requests, coalesce(p.requests, 0) AS previous_requests
    FROM daily d LEFT JOIN daily p ON p.seed = d.seed AND p.request_day = d.request_day - 1
    QUALIFY pos <= 30
    """,
)

REQUEST_NAME_SUGGESTIONS = statement(
    REQUESTS,
    f"typed AS (SELECT DISTINCT seed, {normalize_name_sql('seed')} AS a FROM requests ANTI JOIN repos ON seed = repo_name)",
    f"known AS (SELECT *, {normalize_name_sql('repo_name')} AS b FROM repos)",
    # DuckDB's levenshtein counts bytes (up to four per character), so it is only used to prefilter candidate pairs.
    "near AS MATERIALIZED (FROM typed JOIN known ON abs(length(a) - length(b)) <= 1 WHERE levenshtein(a, b) <= 4)",
    """
    matches AS (
        SELECT seed, id AS repo_id, repo_name, (a <> b)::INT AS distance FROM near
        WHERE list_bool_or([
            left(a, i) = left(b, i)
                AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
            FOR i IN range(length(a) + 1)
        ])
        QUALIFY row_number() OVER (PARTITION BY seed ORDER BY distance, influence DESC NULLS LAST, id) = 1
    )""",
    "SELECT seed, repo_id, repo_name, distance FROM typed LEFT JOIN matches USING (seed)",
)
