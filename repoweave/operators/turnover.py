"""Weekly developer turnover per repository."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, expr, lag, lit, next_day

from repoweave.functions.times import utc_day
from repoweave.model import Graph
from repoweave.operators.changes import EDGE_KEY, last_changes
from repoweave.operators.edges import contributions, edges_between


def compute_developer_turnover(graph: Graph, changes: DataFrame) -> DataFrame:
    """Return ``(repo_id, week_start, joined, departed, developers)`` for each week whose developer set changed.

    Weeks start on Monday at 00:00 UTC, and ``developers`` is the end-of-week count. Only a pair's latest change
    in each week is used, so both windows hold at most one row per week, regardless of repository activity.
    """
    week_start = next_day(date_sub(utc_day("changed_at"), 7), "Mon")
    changes_with_week = edges_between(
        graph.with_edges(changes), "actor", "repo"
    ).withColumn("week_start", week_start)
    initial_edges = contributions(graph).toDF(*EDGE_KEY)
    weekly_states = last_changes(changes_with_week, [*EDGE_KEY, "week_start"], [])
    weekly_states = weekly_states.join(
        initial_edges.withColumn("had", lit(1)), EDGE_KEY, "left"
    )

    is_active = col("live").cast("int")
    was_active = coalesce(
        lag(is_active).over(Window.partitionBy(*EDGE_KEY).orderBy("week_start")),
        "had",
        lit(0),
    )
    transitions = (
        weekly_states.withColumn("move", is_active - was_active)
        .filter("move <> 0")
        .groupBy("dst", "week_start")
    )
    weekly_counts = transitions.agg(
        expr("count_if(move > 0) AS joined"), expr("count_if(move < 0) AS departed")
    )
    return weekly_counts.join(
        initial_edges.groupBy("dst").count(), "dst", "left"
    ).selectExpr(
        "dst AS repo_id",
        "week_start",
        "joined",
        "departed",
        "coalesce(count, 0) + sum(joined - departed) OVER (PARTITION BY dst ORDER BY week_start) AS developers",
    )
