"""DuckDB SQL reference queries for the network jobs."""

from repoweave.plans.common_sql import NETWORKS, statement


def _name_length_guard_sql(name_col: str) -> str:
    return rf"pos <= 1 + length(regexp_replace({name_col}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g'))"


REPO_NETWORK = statement(
    NETWORKS, "SELECT * EXCLUDE (kind) FROM elements WHERE kind = 'repo'"
)

DEVELOPER_NETWORK = statement(
    NETWORKS, "SELECT * EXCLUDE (kind) FROM elements WHERE kind = 'developer'"
)

COLLABORATOR_NETWORK = statement(
    NETWORKS,
    "links AS (SELECT source, target, weight FROM named_edges WHERE kind = 'developer')",
    """
    strongest AS (
        SELECT target AS seed, source AS name, weight,
            (row_number() OVER (PARTITION BY target ORDER BY weight DESC NULLS LAST, source))::INT AS pos
        FROM links WHERE source <> target QUALIFY pos <= 30
    )""",
    """
    SELECT seed, 'peer' AS element, pos, source, target, weight AS value
    FROM (
        SELECT DISTINCT a.seed, a.pos, a.name AS source, b.name AS target
        FROM strongest a JOIN strongest b ON a.seed = b.seed AND a.pos < b.pos
    ) JOIN links USING (source, target)
    UNION ALL
    SELECT seed, 'node', pos, name, NULL, weight FROM strongest QUALIFY pos = min(pos) OVER (PARTITION BY seed, name)
    """,
)

REPO_NETWORK_NAME_GUARD = statement(
    NETWORKS,
    f"SELECT * EXCLUDE (kind) FROM peers WHERE kind = 'repo' AND {_name_length_guard_sql('source')}",
)

NETWORK_NEST = statement(NETWORKS, "SELECT * FROM nested")

REPO_IN_NEIGHBORS = statement(
    NETWORKS,
    "SELECT seed, name, influence, seed_influence, weight FROM incoming WHERE kind = 'repo'",
)

ACTOR_IN_NEIGHBORS = statement(
    NETWORKS, "SELECT seed, name, weight FROM incoming WHERE kind = 'developer'"
)

TOP_CANDIDATES = statement(
    NETWORKS,
    """
    SELECT kind, seed, pos, c.name, c.weight, m.name IS NOT NULL AS is_node
    FROM candidates c LEFT JOIN members m USING (kind, seed, pos)
    """,
)

DEDUPE_CANDIDATES = statement(
    NETWORKS, "SELECT kind, seed, pos, name, weight FROM members"
)

LATER_CANDIDATES = statement(
    NETWORKS,
    """
    SELECT kind, seed, pos, source, list(target ORDER BY target_pos) AS targets
    FROM (
        SELECT a.kind, a.seed, a.pos, a.name AS source, b.name AS target, min(b.pos) AS target_pos
        FROM candidates a JOIN candidates b ON a.kind = b.kind AND a.seed = b.seed AND a.pos < b.pos
        GROUP BY ALL
    ) GROUP BY ALL
    """,
)

NAME_LENGTH_GUARD = statement(
    NETWORKS,
    f"SELECT seed, pos, name, weight FROM candidates WHERE kind = 'repo' AND {_name_length_guard_sql('name')}",
)

SEED_NODE = statement(
    NETWORKS, "SELECT seed, source AS name, value FROM elements WHERE pos = 0"
)

NEIGHBOR_NODES = statement(
    NETWORKS,
    "SELECT kind, seed, pos, source AS name, value FROM elements WHERE element = 'node' AND pos > 0",
)

REPO_NETWORK_NODES = statement(
    NETWORKS,
    "SELECT seed, pos, source AS name, value FROM elements WHERE element = 'node' AND kind = 'repo'",
)

_EDGES = "SELECT seed, pos, source, target, value AS weight FROM elements"

SPOKE_EDGES = statement(NETWORKS, f"{_EDGES} WHERE element = 'spoke'")

REPO_PEER_EDGES = statement(
    NETWORKS, "SELECT * EXCLUDE (kind) FROM peers WHERE kind = 'repo'"
)

ACTOR_PEER_EDGES = statement(
    NETWORKS, "SELECT * EXCLUDE (kind) FROM peers WHERE kind = 'developer'"
)

REPO_NETWORK_EDGES = statement(
    NETWORKS, f"{_EDGES} WHERE element <> 'node' AND kind = 'repo'"
)
