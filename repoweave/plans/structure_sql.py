"""DuckDB SQL reference queries for the graph structure jobs that have deterministic results."""

from repoweave.plans.common_sql import VERTICES, DEVELOPER_REPO_EDGES, statement

_TEAMS = f"""{DEVELOPER_REPO_EDGES},
    teams AS (SELECT DISTINCT repo_id, actor_id FROM work),
    sizes AS (SELECT repo_id, count(*) AS size FROM teams GROUP BY repo_id),
    common AS (
        SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared
        FROM teams a JOIN teams b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id GROUP BY ALL
    )"""

_COLLABORATORS = """
    links AS (
        SELECT DISTINCT unnest([src, dst]) AS one, unnest([dst, src]) AS other FROM relationships
        WHERE src <> dst AND src IN (SELECT id FROM actors) AND dst IN (SELECT id FROM actors)
    )"""

CONNECTED_COMPONENTS = statement(
    VERTICES,
    "links AS (SELECT DISTINCT unnest([src, dst]) AS one, unnest([dst, src]) AS other FROM relationships)",
    """
    labels (id, component) USING KEY (id) AS (
        SELECT id, id FROM (SELECT id FROM vertices UNION SELECT one FROM links)
        UNION ALL
        SELECT other, min(fresh.component)
        FROM labels fresh JOIN links ON one = fresh.id JOIN recurring.labels known ON known.id = other
        WHERE fresh.component < known.component GROUP BY other
    )""",
    "SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels",
)

LANDMARK_DISTANCES = statement(
    VERTICES,
    """
    reached (id, hops, landmark_id) USING KEY (id) AS (
        (SELECT id, 0, id FROM repos WHERE isfinite(influence) ORDER BY influence DESC, id LIMIT 30)
        UNION ALL
        SELECT src, min(hops) + 1, min(landmark_id) FROM reached JOIN relationships ON dst = id
        WHERE src NOT IN (SELECT id FROM recurring.reached) GROUP BY src
    )""",
    "SELECT DISTINCT id, hops, landmark_id FROM vertices LEFT JOIN reached USING (id)",
)

DEVELOPER_TRIANGLES = statement(
    _COLLABORATORS,
    """
    SELECT id AS actor_id, coalesce(degree, 0) AS collaborators, coalesce(closed, 0) AS triangles,
        2 * triangles / nullif(degree * (degree - 1), 0) AS clustering
    FROM actors
    LEFT JOIN (SELECT one AS id, count(*) AS degree FROM links GROUP BY one) USING (id)
    LEFT JOIN (
        SELECT a.one AS id, count(*) AS closed
        FROM links a JOIN links b ON a.one = b.one AND a.other < b.other
        JOIN links c ON c.one = a.other AND c.other = b.other GROUP BY a.one
    ) USING (id)
    """,
)

SHARED_DEVELOPERS = statement(
    _TEAMS,
    """
    SELECT repo_a, repo_b, coalesce(a.size, 0) AS developers_a, coalesce(b.size, 0) AS developers_b,
        coalesce(c.shared, 0) AS shared,
        coalesce(c.shared, 0) / nullif(developers_a + developers_b - coalesce(c.shared, 0), 0) AS jaccard
    FROM (
        SELECT DISTINCT least(src, dst) AS repo_a, greatest(src, dst) AS repo_b FROM relationships
        WHERE src <> dst AND src IN (SELECT id FROM repos) AND dst IN (SELECT id FROM repos)
    )
    LEFT JOIN common c USING (repo_a, repo_b)
    LEFT JOIN sizes a ON a.repo_id = repo_a
    LEFT JOIN sizes b ON b.repo_id = repo_b
    """,
)

SIMILAR_REPOS = statement(
    _TEAMS,
    """
    SELECT repo_a, repo_b, shared, shared / (a.size + b.size - shared) AS jaccard
    FROM common JOIN sizes a ON a.repo_id = repo_a JOIN sizes b ON b.repo_id = repo_b
    WHERE a.size >= 3 AND b.size >= 3 AND jaccard >= 0.5
    """,
)
