"""DuckDB reference queries for the change log jobs."""

from repoweave.plans.common_sql import (
    CHANGED_EDGES,
    CHANGED_REPOS,
    PARSED_EDGES,
    DEVELOPER_REPO_EDGES,
    statement,
)

RELATIONSHIP_MERGE = statement(CHANGED_EDGES, "SELECT * FROM changed_edges")

REPO_MERGE = statement(CHANGED_REPOS, "SELECT * FROM changed_repos")

REPO_NAME_HISTORY = statement(
    """
    states AS (
        SELECT * FROM (
            SELECT id, changed_at AS valid_from, if(op = 'upsert', repo_name, NULL) AS repo_name
            FROM repo_changes WHERE op IN ('upsert', 'delete')
            QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
            UNION ALL SELECT id, NULL, repo_name FROM repos
        )
    )""",
    """
    renames AS (
        SELECT * FROM states
        QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
    )""",
    """
    periods AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM renames
    )""",
    """
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))::INT AS version,
        repo_name, valid_from, valid_to
    FROM periods WHERE repo_name IS NOT NULL
    """,
)

DEVELOPER_TURNOVER = statement(
    DEVELOPER_REPO_EDGES,
    """
    events AS (
        SELECT * FROM (
            SELECT src AS actor_id, dst AS repo_id, make_timestamp(epoch_us(changed_at)) AS moment, change_id, op
            FROM relationship_changes
            WHERE op IN ('upsert', 'delete') AND src IN (SELECT id FROM actors) AND dst IN (SELECT id FROM repos)
            UNION ALL SELECT actor_id, repo_id, TIMESTAMP '-infinity', 0, 'upsert' FROM work
        )
    )""",
    "weeks AS (SELECT DISTINCT date_trunc('week', moment)::DATE AS week_start FROM events WHERE isfinite(moment))",
    """
    states AS (
        SELECT repo_id, week_start,
            coalesce(arg_max(op, (moment, change_id)) FILTER (moment < week_start) = 'upsert', false) AS at_start,
            coalesce(arg_max(op, (moment, change_id)) FILTER (moment < week_start + 7) = 'upsert', false) AS at_end
        FROM events, weeks GROUP BY repo_id, week_start, actor_id
    )""",
    """
    SELECT repo_id, week_start, count(*) FILTER (at_end > at_start) AS joined,
        count(*) FILTER (at_end < at_start) AS departed, count(*) FILTER (at_end) AS developers
    FROM states GROUP BY ALL HAVING joined + departed > 0
    """,
)

EXPORT_RECONCILIATION = statement(
    PARSED_EDGES,
    """
    exported AS (
        SELECT src, dst, max(weight) AS old_weight FROM parsed WHERE bad_field IS NULL AND isfinite(weight) GROUP BY ALL
    )""",
    "stored AS (SELECT src, dst, max(weight) AS new_weight FROM relationships WHERE isfinite(weight) GROUP BY ALL)",
    """
    SELECT src, dst, if(old_weight IS NULL, 'insert', if(new_weight IS NULL, 'delete', 'update')) AS action,
        old_weight, new_weight
    FROM exported FULL JOIN stored USING (src, dst) WHERE old_weight IS DISTINCT FROM new_weight
    """,
)
