"""Shared common table expressions (CTEs) and SQL fragments for the DuckDB reference queries.

The queries compute each result as directly as possible and share no logic with the Spark code.
"""

import string


def statement(*parts: str) -> str:
    """Build a query from CTEs followed by the final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{select}"


def normalize_name_sql(expr: str) -> str:
    """Return SQL that trims surrounding spaces from ``expr`` and lowercases its ASCII letters."""
    return f"translate(trim({expr}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def build_network_ctes(
    edges: str = "relationships", prefix: str = "", vertices: str = "named"
) -> str:
    """Return the CTEs for every network stage, from ``incoming`` to ``nested``.

    ``edges`` and ``vertices`` are table names; the latter must have the schema defined by ``NAMED_VERTICES``.
    """
    return f"""
{prefix}named_edges AS (
    SELECT s.kind, s.name AS source, t.name AS target, e.weight
    FROM {edges} e JOIN {vertices} s ON s.id = e.src JOIN {vertices} t ON t.id = e.dst AND t.kind = s.kind
),
{prefix}incoming AS (
    SELECT s.kind, t.name AS seed, s.name, s.influence, t.influence AS seed_influence, e.src, e.dst, e.weight
    FROM {edges} e JOIN {vertices} s ON s.id = e.src JOIN {vertices} t ON t.id = e.dst AND t.kind = 'repo'
),
{prefix}candidates AS (
    SELECT *, (row_number() OVER (PARTITION BY kind, seed ORDER BY weight DESC NULLS LAST, name, src, dst))::INT AS pos
    FROM {prefix}incoming QUALIFY pos <= 30
),
{prefix}members AS (
    SELECT * FROM {prefix}candidates WHERE kind <> 'repo' OR name <> seed
    QUALIFY pos = min(pos) OVER (PARTITION BY kind, seed, name)
),
{prefix}peers AS (
    SELECT kind, seed, pos, source, target, weight
    FROM (
        SELECT DISTINCT a.kind, a.seed, a.pos, a.name AS source, b.name AS target
        FROM {prefix}candidates a JOIN {prefix}candidates b ON a.kind = b.kind AND a.seed = b.seed AND a.pos < b.pos
    ) JOIN {prefix}named_edges USING (kind, source, target)
),
{prefix}elements (kind, seed, element, pos, source, target, value) AS (
    SELECT * FROM (
        SELECT kind, seed, 'peer', pos, source, target, weight FROM {prefix}peers
        UNION ALL SELECT kind, seed, 'node', 0, seed, NULL, seed_influence FROM {prefix}candidates
            WHERE kind = 'repo' AND pos = 1
        UNION ALL SELECT kind, seed, 'node', pos, name, NULL, if(kind = 'repo', influence, weight) FROM {prefix}members
        UNION ALL SELECT kind, seed, 'spoke', pos, seed, name, weight FROM {prefix}members WHERE kind = 'repo'
    )
),
{prefix}nested AS (
    SELECT kind, seed,
        list(struct_pack(name := source, value) ORDER BY pos) FILTER (element = 'node') AS nodes,
        coalesce(
            list(struct_pack(source, target, weight := value) ORDER BY element DESC, pos, target, value NULLS FIRST)
            FILTER (element <> 'node'), []
        ) AS edges,
        count_if(element = 'node')::INT AS node_count,
        count_if(element <> 'node')::INT AS edge_count
    FROM {prefix}elements GROUP BY kind, seed
)"""


POSITIVE_WEIGHT = "isfinite(weight) AND weight > 0"

VERTICES = """
vertices AS (
    SELECT * FROM (
        SELECT 'repo' AS label, id, repo_name AS name, influence FROM repos
        UNION ALL SELECT 'actor', id, actor_login, NULL FROM actors
    )
)"""

NAMED_VERTICES = f"""{VERTICES},
named AS (SELECT *, if(label = 'repo', 'repo', 'developer') AS kind FROM vertices WHERE name IS NOT NULL)"""

NETWORKS = f"{NAMED_VERTICES},{build_network_ctes()}"

REQUESTS = """
requests AS (
    SELECT DISTINCT request_id, requested_at, kind, owner || '/' || repo AS seed,
        make_timestamp(epoch_us(requested_at))::DATE AS request_day
    FROM network_requests WHERE kind IN ('repo', 'developer') AND owner IS NOT NULL AND repo IS NOT NULL
),
wanted AS (SELECT DISTINCT kind, seed FROM requests)"""

LAST_EDGE_CHANGES = """
last_changes AS (
    SELECT * FROM relationship_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CHANGED_EDGES = f"""{LAST_EDGE_CHANGES},
changed_edges AS (
    SELECT * FROM (
        SELECT src, dst, weight, change_id FROM last_changes WHERE op = 'upsert'
        UNION ALL SELECT src, dst, weight, NULL FROM relationships ANTI JOIN last_changes USING (src, dst)
    )
)"""

CHANGED_REPOS = """
last_repo_changes AS (
    SELECT * FROM repo_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed_repos AS (
    SELECT * FROM (
        SELECT id, repo_name, influence, if(id IN (SELECT id FROM repos), 'updated', 'created') AS status
        FROM last_repo_changes WHERE op = 'upsert'
        UNION ALL SELECT id, repo_name, influence, 'kept' FROM repos ANTI JOIN last_repo_changes USING (id)
    )
)"""

DEVELOPER_REPO_EDGES = """
work AS (
    SELECT src AS actor_id, dst AS repo_id, weight FROM relationships
    WHERE src IN (SELECT id FROM actors) AND dst IN (SELECT id FROM repos)
)"""

PARSED_EDGES = r"""
parsed AS (
    SELECT if(regexp_full_match(a, '[+-]?\d+'), try_cast(a AS BIGINT), NULL) AS src,
        if(regexp_full_match(b, '[+-]?\d+'), try_cast(b AS BIGINT), NULL) AS dst,
        if(regexp_full_match(c, ' *[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *'),
            try_cast(c AS DOUBLE), NULL) AS weight,
        CASE WHEN src IS NULL THEN 'src' WHEN dst IS NULL THEN 'dst'
             WHEN weight IS NULL THEN 'weight' END AS bad_field
    FROM edge_export AS export (a, b, c)
)"""
