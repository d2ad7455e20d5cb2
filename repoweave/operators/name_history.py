"""Repository name history as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from repoweave.operators.changes import last_changes
from repoweave.operators.skew import with_running_totals


def name_history(repos: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(id, version, repo_name, valid_from, valid_to)`` for each continuous period under one name.

    A null ``valid_from`` means the name dates from the snapshot; a null ``valid_to`` means it is current.
    No period covers the time a repository is deleted or unnamed. Only the last change per timestamp applies.
    """
    snapshot = repos.filter("repo_name IS NOT NULL").selectExpr(
        "id", "timestamp(NULL) AS at", "repo_name"
    )
    deduped_changes = last_changes(
        changes.withColumn("at", col("changed_at")), ["id", "at"], ["repo_name"]
    )
    changed_ids = deduped_changes.select("id").distinct()
    states = snapshot.join(changed_ids, "id", "left_semi").unionByName(
        deduped_changes.selectExpr("id", "at", "if(live, repo_name, NULL) AS repo_name")
    )

    # Use row numbers and a self-join instead of lag(), which would sort all changes for an id in one task.
    numbered = with_running_totals(states, "id", ["at"], step=lit(1))
    previous = numbered.selectExpr("id", "step + 1 AS step", "repo_name AS old_name")
    renames = numbered.join(previous, ["id", "step"], "left").filter(
        "NOT repo_name <=> old_name"
    )
    versioned = with_running_totals(
        renames, "id", ["step"], opened=expr("int(repo_name IS NOT NULL)")
    )

    period_starts = versioned.filter("repo_name IS NOT NULL").selectExpr(
        "id", "int(opened) AS version", "repo_name", "at AS valid_from"
    )
    period_ends = versioned.filter("old_name IS NOT NULL").selectExpr(
        "id", "int(opened - int(repo_name IS NOT NULL)) AS version", "at AS valid_to"
    )
    unchanged = snapshot.join(changed_ids, "id", "left_anti").selectExpr(
        "id", "1 AS version", "repo_name", "at AS valid_from", "at AS valid_to"
    )
    return period_starts.join(period_ends, ["id", "version"], "left").unionByName(
        unchanged
    )
