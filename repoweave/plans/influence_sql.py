"""DuckDB SQL reference queries for the influence reports."""

from repoweave.plans.common_sql import POSITIVE_WEIGHT, DEVELOPER_REPO_EDGES, statement

_REPOS_WITH_OWNER = "owned AS (SELECT *, split_part(repo_name, '/', 1) AS owner FROM repos WHERE contains(repo_name, '/'))"

INFLUENCE_RANKING = """
    SELECT id, repo_name, influence, rank() OVER (ORDER BY influence DESC) AS influence_rank,
        100 * cume_dist() OVER (ORDER BY influence) AS percentile
    FROM repos WHERE isfinite(influence)
"""

RANK_CONTRIBUTIONS = f"""
    SELECT src, dst, share, if(isfinite(influence), share * influence, NULL) AS contribution
    FROM (
        SELECT src, dst, sum(weight) / sum(sum(weight)) OVER (PARTITION BY src) AS share
        FROM relationships WHERE {POSITIVE_WEIGHT} GROUP BY src, dst
    ) JOIN repos ON id = src
"""

OWNER_INFLUENCE = statement(
    _REPOS_WITH_OWNER,
    """
    owners AS (
        SELECT owner, count(*) AS repo_count,
            coalesce(sum(influence) FILTER (isfinite(influence)), 0) AS total_influence,
            first(repo_name ORDER BY influence DESC, id) FILTER (isfinite(influence)) AS top_repo
        FROM owned GROUP BY owner
    )""",
    "SELECT *, total_influence / nullif(sum(total_influence) OVER (), 0) AS share FROM owners",
)

OWNER_GRAPH = statement(
    _REPOS_WITH_OWNER,
    f"""
    SELECT s.owner AS source_owner, t.owner AS target_owner, count(DISTINCT (src, dst)) AS repo_pairs,
        sum(e.weight) AS weight, sum(e.weight) / sum(sum(e.weight)) OVER (PARTITION BY s.owner) AS share
    FROM relationships e JOIN owned s ON s.id = src JOIN owned t ON t.id = dst
    WHERE src <> dst AND {POSITIVE_WEIGHT} GROUP BY s.owner, t.owner
    """,
)

DEVELOPER_PORTFOLIO = statement(
    DEVELOPER_REPO_EDGES,
    f"effort AS (SELECT actor_id, repo_id, max(weight) AS weight FROM work WHERE {POSITIVE_WEIGHT} GROUP BY ALL)",
    """
    SELECT actor_id, (row_number() OVER (PARTITION BY actor_id ORDER BY weight DESC, repo_id))::INT AS pos,
        repo_id, repo_name, weight, weight / sum(weight) OVER (PARTITION BY actor_id) AS share
    FROM effort JOIN repos ON id = repo_id QUALIFY pos <= 30
    """,
)

DEVELOPER_CONCENTRATION = statement(
    DEVELOPER_REPO_EDGES,
    f"""
    shares AS (
        SELECT repo_id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY repo_id) AS share
        FROM work WHERE {POSITIVE_WEIGHT} GROUP BY repo_id, actor_id
    )""",
    """
    ranked AS (
        SELECT *, count(*) OVER leading_rows AS taken, sum(share) OVER leading_rows AS held FROM shares
        WINDOW leading_rows AS (PARTITION BY repo_id ORDER BY share DESC ROWS UNBOUNDED PRECEDING)
    )""",
    """
    SELECT repo_id, count(*) AS developers, max(share) AS top_share, sum(share * share) AS concentration,
        min(taken) FILTER (held >= 0.499999999) AS bus_factor
    FROM ranked GROUP BY repo_id
    """,
)

DEVELOPER_INFLUENCE_CREDIT = statement(
    DEVELOPER_REPO_EDGES,
    f"""
    earnings AS (
        SELECT actor_id, repo_id, influence * weight / sum(weight) OVER (PARTITION BY repo_id) AS earned
        FROM work JOIN repos ON id = repo_id WHERE {POSITIVE_WEIGHT} AND isfinite(influence)
    )""",
    """
    SELECT id AS actor_id, actor_login, count(DISTINCT repo_id) AS repo_count, coalesce(sum(earned), 0) AS credit
    FROM actors LEFT JOIN earnings ON id = earnings.actor_id GROUP BY id, actor_login
    """,
)
