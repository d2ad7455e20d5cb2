"""DuckDB SQL reference queries for the graph snapshot jobs."""

from repoweave.plans.common_sql import (
    NAMED_VERTICES,
    POSITIVE_WEIGHT,
    VERTICES,
    normalize_name_sql,
    statement,
)

GRAPH_LOAD = statement(
    NAMED_VERTICES,
    """
    SELECT 'repo' AS name, count(*) AS row_count, count(*) - count(repo_name) AS unusable_rows FROM repos
    UNION ALL SELECT 'actor', count(*), count(*) - count(actor_login) FROM actors
    UNION ALL SELECT 'relationship', count(*),
        count(*) FILTER (src NOT IN (SELECT id FROM named) OR dst NOT IN (SELECT id FROM named))
    FROM relationships
    """,
)

GRAPH_SCAN = statement(
    VERTICES,
    "SELECT * FROM vertices UNION ALL BY NAME SELECT 'relationship' AS label, * FROM relationships",
)

GRAPH_COUNTS = """
    SELECT 'repo' AS name, count(*) AS count FROM repos
    UNION ALL SELECT 'actor', count(*) FROM actors
    UNION ALL SELECT 'relationship', count(*) FROM relationships
"""

GRAPH_COUNTS_PIVOT = """
    SELECT (SELECT count(*) FROM repos) AS repo, (SELECT count(*) FROM actors) AS actor,
        (SELECT count(*) FROM relationships) AS relationship
"""

VERTEX_LOOKUP = statement(
    NAMED_VERTICES,
    """
    SELECT lookup_id, id, name, influence
    FROM edge_lookups JOIN named ON label = vertex_label AND list_contains(source_names, name)
    """,
)

OUT_EDGES_TO = statement(
    NAMED_VERTICES,
    """
    SELECT lookup_id, s.name AS source, t.name AS target, weight
    FROM edge_lookups
    JOIN named s ON s.label = vertex_label AND list_contains(source_names, s.name)
    JOIN relationships ON src = s.id
    JOIN named t ON t.id = dst AND t.label = s.label
    WHERE list_contains(target_names, t.name)
    """,
)

VERTICES_FROM_EDGES = (
    "SELECT src AS id FROM relationships UNION SELECT dst FROM relationships"
)

VERTEX_DEGREES = """
    SELECT id, coalesce(o.n, 0) AS out_edges, coalesce(i.n, 0) AS in_edges,
        coalesce(o.total, 0) AS out_weight, coalesce(i.total, 0) AS in_weight
    FROM (SELECT src AS id, count(*) AS n, sum(weight) AS total FROM relationships GROUP BY src) o
    FULL JOIN (SELECT dst AS id, count(*) AS n, sum(weight) AS total FROM relationships GROUP BY dst) i USING (id)
"""

UNDIRECTED_EDGE_TABLE = """
    SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id, count(*) AS edges,
        sum(weight) FILTER (isfinite(weight) AND src <= dst) AS forward_weight,
        sum(weight) FILTER (isfinite(weight) AND src > dst) AS backward_weight
    FROM relationships GROUP BY low_id, high_id
"""

GRAPH_AUDIT = statement(
    VERTICES,
    """
    SELECT 'null_name' AS check_name, count(*) AS found FROM vertices WHERE name IS NULL
    UNION ALL SELECT 'isolated_vertex', count(*) FROM vertices
        WHERE id NOT IN (SELECT src FROM relationships UNION SELECT dst FROM relationships)
    UNION ALL SELECT 'id_in_both', count(*) FROM repos JOIN actors USING (id)
    UNION ALL SELECT 'bad_influence', count(*) FROM repos WHERE influence IS NULL OR NOT isfinite(influence)
    UNION ALL SELECT 'dangling_edge', count(*) FROM relationships
        WHERE src NOT IN (SELECT id FROM vertices) OR dst NOT IN (SELECT id FROM vertices)
    UNION ALL SELECT 'self_loop', count(*) FROM relationships WHERE src = dst
    UNION ALL SELECT 'bad_weight', count(*) FROM relationships WHERE weight IS NULL OR NOT isfinite(weight)
    UNION ALL SELECT 'nonpositive_weight', count(*) FROM relationships WHERE isfinite(weight) AND weight <= 0
    UNION ALL SELECT 'parallel_edge', count(*) - count(DISTINCT (src, dst)) FROM relationships
    UNION ALL SELECT 'repeated_edge', count(*) - count(DISTINCT (src, dst, weight)) FROM relationships
    """,
)

EDGE_KIND_SUMMARY = statement(
    VERTICES,
    "labels AS (SELECT id, max(label) AS label FROM vertices GROUP BY id)",
    """
    SELECT coalesce(s.label, 'unknown') AS source_label, coalesce(t.label, 'unknown') AS target_label,
        count(*) AS edges, count(DISTINCT (e.src, e.dst)) AS pairs,
        count(DISTINCT (e.src, e.dst)) FILTER (back.src <> back.dst) AS reciprocal_pairs,
        sum(weight) FILTER (isfinite(weight)) AS total_weight, max(weight) FILTER (isfinite(weight)) AS max_weight
    FROM relationships e
    LEFT JOIN labels s ON s.id = e.src
    LEFT JOIN labels t ON t.id = e.dst
    LEFT JOIN (SELECT DISTINCT src, dst FROM relationships) back ON back.src = e.dst AND back.dst = e.src
    GROUP BY source_label, target_label
    """,
)

NAMESAKE_REPORT = statement(
    NAMED_VERTICES,
    f"""
    SELECT label, id, name, {normalize_name_sql("name")} AS folded_name,
        count(*) OVER (PARTITION BY label, name) AS same_name,
        count(*) OVER (PARTITION BY label, folded_name) AS same_folded
    FROM named QUALIFY same_folded > 1
    """,
)

GRAPH_REPAIR = statement(
    NAMED_VERTICES,
    """
    kept AS (
        SELECT *, min(id) OVER (PARTITION BY label, name) AS merged FROM named
        WHERE label = 'repo' OR id NOT IN (SELECT id FROM repos)
    )""",
    f"""
    SELECT label AS element, merged AS src, merged AS dst, name,
        max(influence) FILTER (isfinite(influence)) AS value, count(*) AS input_rows
    FROM kept GROUP BY label, merged, name
    UNION ALL
    SELECT 'edge', s.merged, t.merged, NULL, max(weight), count(*)
    FROM relationships JOIN kept s ON s.id = src JOIN kept t ON t.id = dst
    WHERE s.merged <> t.merged AND {POSITIVE_WEIGHT} GROUP BY s.merged, t.merged
    """,
)
