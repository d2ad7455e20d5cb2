"""DuckDB SQL reference queries for the ranking jobs."""

from repoweave.plans.common_sql import (
    CHANGED_EDGES,
    PARSED_EDGES,
    POSITIVE_WEIGHT,
    REQUESTS,
    VERTICES,
    DEVELOPER_REPO_EDGES,
    statement,
)


def _build_edge_share_ctes(edges: str, prefix: str) -> str:
    return f"""
    {prefix}_edges AS MATERIALIZED (SELECT src, dst, weight, sum(weight) OVER (PARTITION BY src) AS total FROM {edges}),
    {prefix}_ids AS MATERIALIZED (SELECT DISTINCT unnest([src, dst]) AS id FROM {prefix}_edges)"""


def _build_pagerank_ctes(
    edges: str, name: str = "ranks", reset_prob: float = 0.15, iterations: int = 200
) -> str:
    """Build the PageRank CTEs: ``{name}`` for the final ``(id, pagerank)``, ``{name}_steps`` for every iteration."""
    return f"""{_build_edge_share_ctes(edges, name)},
    {name}_steps (step, id, pagerank) AS (
        SELECT 0, id, 1::DOUBLE FROM {name}_ids
        UNION ALL
        SELECT step + 1, id, coalesce({reset_prob} + (1 - {reset_prob}::DOUBLE) * received, pagerank)
        FROM {name}_steps LEFT JOIN (
            SELECT dst AS id, sum(pagerank * weight / total) AS received
            FROM {name}_steps JOIN {name}_edges ON src = id GROUP BY dst
        ) USING (id)
        WHERE step < {iterations}
    ),
    {name} AS (SELECT id, pagerank FROM {name}_steps WHERE step = {iterations})"""


_WEIGHTED_EDGES = "relationships WHERE weight IS NOT NULL"
_POSITIVE_EDGES = f"relationships WHERE {POSITIVE_WEIGHT}"

WEIGHTED_PAGERANK = statement(
    _build_pagerank_ctes(_WEIGHTED_EDGES, reset_prob=0.25, iterations=10),
    "SELECT * FROM ranks",
)

PAGERANK_JOB = statement(
    PARSED_EDGES,
    _build_pagerank_ctes("parsed WHERE bad_field IS NULL"),
    "SELECT * FROM ranks",
)

PAGERANK_RESUME = statement(
    _build_pagerank_ctes(_POSITIVE_EDGES, iterations=20),
    "SELECT id, s.pagerank AS saved_pagerank, r.pagerank FROM ranks r JOIN ranks_steps s USING (id) WHERE step = 12",
)

PAGERANK_LEADERBOARD = statement(
    VERTICES,
    _build_pagerank_ctes(_POSITIVE_EDGES),
    """
    SELECT label, (row_number() OVER (PARTITION BY label ORDER BY pagerank DESC, id))::INT AS pos, id, name, pagerank
    FROM vertices JOIN ranks USING (id) QUALIFY pos <= 100
    """,
)

INFLUENCE_REFRESH = statement(
    _build_pagerank_ctes(_POSITIVE_EDGES),
    """
    SELECT id, repo_name, r.influence AS old_influence, coalesce(pagerank, r.influence) AS influence,
        pagerank IS NOT NULL AS refreshed
    FROM repos r LEFT JOIN ranks USING (id)
    """,
)

PAGERANK_AFTER_CHANGES = statement(
    CHANGED_EDGES,
    _build_pagerank_ctes(_POSITIVE_EDGES, "earlier"),
    _build_pagerank_ctes(f"changed_edges WHERE {POSITIVE_WEIGHT}", "later"),
    "SELECT id, a.pagerank AS old_pagerank, b.pagerank AS new_pagerank FROM earlier a FULL JOIN later b USING (id)",
)

PERSONALIZED_PAGERANK = statement(
    REQUESTS,
    _build_edge_share_ctes(_POSITIVE_EDGES, "walk"),
    """
    steps (step, id, demand, score) AS (
        SELECT 0, id, count(request_id), count(request_id)::DOUBLE
        FROM walk_ids LEFT JOIN repos USING (id) LEFT JOIN requests ON seed = repo_name GROUP BY id
        UNION ALL
        SELECT step + 1, id, demand, 0.15::DOUBLE * demand + 0.85 * coalesce(received, 0)
        FROM steps LEFT JOIN (
            SELECT dst AS id, sum(score * weight / total) AS received
            FROM steps JOIN walk_edges ON src = id GROUP BY dst
        ) USING (id)
        WHERE step < 200
    )""",
    "SELECT id, demand, score FROM steps WHERE step = 200",
)

HUBS_AND_AUTHORITIES = statement(
    DEVELOPER_REPO_EDGES,
    f"effort AS MATERIALIZED (SELECT * FROM work WHERE {POSITIVE_WEIGHT})",
    """
    arcs AS MATERIALIZED (
        SELECT unnest([0, 1]) AS parity, unnest([actor_id, repo_id]) AS src, unnest([repo_id, actor_id]) AS dst, weight
        FROM effort
    )""",
    """
    halves (half, id, score) AS (
        SELECT DISTINCT 0, actor_id, 1::DOUBLE FROM effort
        UNION ALL
        SELECT half + 1, dst, sum(weight * score) / sum(sum(weight * score)) OVER ()
        FROM halves JOIN arcs ON src = id AND parity = half % 2 WHERE half < 40 GROUP BY half, dst
    )""",
    "SELECT if(half = 39, 'repo', 'actor') AS label, id, score FROM halves WHERE half >= 39",
)

EDGE_TABLE_SCAN = "SELECT * FROM edge_export"

EDGE_COERCE = statement(PARSED_EDGES, "SELECT * FROM parsed")

OUT_WEIGHT = (
    f"SELECT src AS id, sum(weight) AS out_weight FROM {_WEIGHTED_EDGES} GROUP BY src"
)

_RANK_STATE = f"SELECT id, coalesce(out_weight, 0) AS out_weight, pagerank FROM ranks LEFT JOIN ({OUT_WEIGHT}) USING (id)"

RANK_INIT = statement(_build_pagerank_ctes(_WEIGHTED_EDGES, iterations=0), _RANK_STATE)

RANK_STEP = statement(_build_pagerank_ctes(_WEIGHTED_EDGES, iterations=1), _RANK_STATE)

RANK_TABLE_SINK = statement(
    _build_pagerank_ctes(_WEIGHTED_EDGES, iterations=1), "SELECT * FROM ranks"
)
