"""DuckDB SQL reference queries for the network reports."""

from repoweave.plans.common_sql import (
    CHANGED_EDGES,
    NETWORKS,
    POSITIVE_WEIGHT,
    build_network_ctes,
    statement,
)

_REPO_MEMBERS = (
    "repo_members AS (SELECT seed, name, pos FROM members WHERE kind = 'repo')"
)

INDUCED_PEER_EDGES = statement(
    NETWORKS,
    """
    SELECT kind, seed, source, target, max(weight) AS weight, shown
    FROM (
        SELECT a.kind, a.seed, a.name AS source, b.name AS target, bool_or(a.pos < b.pos) AS shown
        FROM candidates a JOIN candidates b ON a.kind = b.kind AND a.seed = b.seed AND a.name <> b.name GROUP BY ALL
    ) JOIN named_edges USING (kind, source, target)
    GROUP BY ALL
    """,
)

NETWORK_COVERAGE = statement(
    NETWORKS,
    """
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY kind, seed ORDER BY weight DESC NULLS LAST) AS pos FROM incoming
    )""",
    f"""
    SELECT kind, seed, count(*) AS incoming_edges,
        sum(if(pos <= 30, weight, 0)) FILTER ({POSITIVE_WEIGHT}) / sum(weight) FILTER ({POSITIVE_WEIGHT}) AS weight_share,
        count(*) FILTER (pos > 30 AND weight IS NOT DISTINCT FROM cut) AS tied_out
    FROM ranked LEFT JOIN (SELECT kind, seed, weight AS cut FROM ranked WHERE pos = 30) USING (kind, seed)
    GROUP BY kind, seed
    """,
)

DEVELOPER_NETWORK_COHESION = statement(
    NETWORKS,
    "roster AS (SELECT seed, name FROM members WHERE kind = 'developer')",
    """
    links AS (
        SELECT a.seed, a.name AS one, b.name AS other
        FROM roster a JOIN roster b ON a.seed = b.seed AND a.name <> b.name
        SEMI JOIN named_edges e ON e.kind = 'developer'
            AND least(source, target) = least(a.name, b.name) AND greatest(source, target) = greatest(a.name, b.name)
    )""",
    """
    reach (seed, name, mate) AS (
        SELECT seed, name, name FROM roster
        UNION SELECT r.seed, r.name, l.other FROM reach r JOIN links l ON l.seed = r.seed AND l.one = r.mate
    )""",
    """
    SELECT seed, count(*)::INT AS developers, coalesce(max(ends) // 2, 0)::INT AS links,
        coalesce(max(ends), 0) / nullif(count(*) * (count(*) - 1), 0) AS density,
        count(DISTINCT team)::INT AS teams, max(size)::INT AS largest_team
    FROM (SELECT seed, min(mate) AS team, count(*) AS size FROM reach GROUP BY seed, name)
    LEFT JOIN (SELECT seed, count(*) AS ends FROM links GROUP BY seed) USING (seed)
    GROUP BY seed
    """,
)

MUTUAL_REPOS = statement(
    NETWORKS,
    _REPO_MEMBERS,
    """
    SELECT a.seed AS repo_a, b.seed AS repo_b, a.pos AS pos_in_a, b.pos AS pos_in_b
    FROM repo_members a JOIN repo_members b ON a.name = b.seed AND b.name = a.seed WHERE a.seed < b.seed
    """,
)

NETWORK_APPEARANCES = statement(
    NETWORKS,
    """
    SELECT kind, name, count(*) AS networks, count(*) FILTER (pos = 1) AS first_places, min(pos) AS best_pos
    FROM members GROUP BY kind, name
    """,
)

SECOND_HOP_REPOS = statement(
    NETWORKS,
    _REPO_MEMBERS,
    """
    beyond AS (
        SELECT a.seed, b.name, count(*)::INT AS via_members
        FROM repo_members a JOIN repo_members b ON a.name = b.seed WHERE b.name <> a.seed GROUP BY ALL
    )""",
    """
    SELECT seed, (row_number() OVER (PARTITION BY seed ORDER BY via_members DESC, name))::INT AS pos, name, via_members
    FROM (SELECT * FROM beyond ANTI JOIN repo_members USING (seed, name)) QUALIFY pos <= 10
    """,
)

NETWORK_MEMBER_CHANGES = statement(
    NETWORKS,
    CHANGED_EDGES,
    build_network_ctes("changed_edges", "new_"),
    """
    SELECT kind, seed, name, old_pos, new_pos
    FROM (SELECT kind, seed, name, min(pos) AS old_pos FROM candidates GROUP BY ALL)
    FULL JOIN (SELECT kind, seed, name, min(pos) AS new_pos FROM new_candidates GROUP BY ALL) USING (kind, seed, name)
    WHERE old_pos IS DISTINCT FROM new_pos
    """,
)
