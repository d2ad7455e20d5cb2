"""Bot detection based only on an account's edges; logins are not used as features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    isnull,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from repoweave.functions.names import extract_owner
from repoweave.model import Graph
from repoweave.operators.edges import (
    contributions,
    degrees,
    linked_pairs,
    positive_edges,
)
from repoweave.operators.overlaps import shared_groups
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

# Z-score of the log owner count at which ``reach`` equals 0.5.
_OUTLIER_Z_THRESHOLD = 3.0

# Floor on the standard deviation, so that one extra repository is not an outlier in a uniform population.
_MIN_DEVIATION = 0.5

# Number of links and collaborators per repository at which ``scatter`` equals 0.5.
_TYPICAL_LINK_COUNT = 4


@releases_scratch
def automation_scores(graph: Graph, threshold: float = 0.5) -> DataFrame:
    """Return each developer's bot ``score`` from 0 to 1, its input features, and whether it meets ``threshold``.

    Humans tend to work on related repositories with collaborators, while bots are installed across unrelated
    ones. The score is the product of two signals, so high activity alone does not flag an account:

    * ``reach``: how unusually high the number of distinct owners the account contributes to is;
    * ``scatter``: how few links among its repositories, and how few collaborators, it has per repository.
    """
    log_owners = when(col("owners") > 0, log1p("owners"))
    developer_features, stats = materialize_with_metrics(
        _compute_developer_features(graph),
        mean=avg(log_owners),
        deviation=stddev_pop(log_owners),
    )
    z_score = (log_owners - lit(stats["mean"])) / max(
        stats["deviation"] or 0.0, _MIN_DEVIATION
    )
    links_per_repo = expr("try_divide(repo_links + collaborators, repos)")
    signals = developer_features.withColumns(
        {
            "reach": zeroifnull(1 / (1 + exp(2 * (_OUTLIER_Z_THRESHOLD - z_score)))),
            "scatter": zeroifnull(1 / (1 + links_per_repo / _TYPICAL_LINK_COUNT)),
        }
    )
    scored = signals.withColumn("score", col("reach") * col("scatter"))
    return scored.withColumn("automated", col("score") >= threshold)


@releases_scratch
def learned_automation_scores(graph: Graph, reviews: DataFrame) -> DataFrame:
    """Train on moderator reviews and return ``(actor_id, verdict, held_out, score, automated)`` per developer.

    ``reviews`` is ``(actor_id, automated)``. An account's ``verdict`` is the value its non-null reviews agree
    on, and otherwise null. A fifth of the accounts are ``held_out``; a logistic regression is fitted to the rest
    using edge counts and weights. If the training set lacks either class, all accounts get the same score.
    """
    verdicts = reviews.groupBy("actor_id").agg(
        expr("nullif(max(automated), NOT min(automated)) AS verdict")
    )
    weight_stats = (
        positive_edges(graph.edges)
        .groupBy(col("src").alias("actor_id"))
        .agg(
            count("*").alias("edges"),
            avg(log1p("weight")).alias("usual_weight"),
            stddev_pop(log1p("weight")).alias("weight_spread"),
        )
    )
    developer_features = (
        _compute_developer_features(graph)
        .drop("actor_login")
        .join(weight_stats, "actor_id", "left")
        .fillna(0)
    )
    feature_array = array(
        *(log1p(name) for name in developer_features.columns if name != "actor_id")
    )
    accounts = developer_features.select(
        "actor_id", feature_array.alias("features")
    ).join(verdicts, "actor_id", "left")
    accounts, metrics = materialize_with_metrics(
        accounts.selectExpr(
            "*",
            "actor_id % 5 = 0 AS held_out",
            "if(held_out, NULL, double(verdict)) AS label",
        ),
        bot_share=avg("label"),
    )
    scored = accounts.withColumn("score", lit(metrics["bot_share"] or 0.0))
    if 0 < (metrics["bot_share"] or 0) < 1:
        train_df = accounts.filter("label IS NOT NULL").withColumn(
            "features", array_to_vector(col("features"))
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(train_df)
        terms = (
            col("features")[index] * weight
            for index, weight in enumerate(model.coefficients.tolist())
        )
        scored = accounts.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    return scored.selectExpr(
        "actor_id", "verdict", "held_out", "score", "score >= 0.5 AS automated"
    )


def remove_automated_accounts(graph: Graph, scores: DataFrame) -> Graph:
    """Remove the accounts flagged in ``scores`` (heuristic or learned) and their edges from the graph."""
    flagged = scores.filter("automated").select("actor_id")
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = spread_join(edges, flagged.toDF(endpoint), endpoint, "left_anti")
    return Graph(
        graph.repos, graph.actors.join(flagged.toDF("id"), "id", "left_anti"), edges
    )


def _compute_developer_features(graph: Graph) -> DataFrame:
    """Count each developer's ``repos``, their ``owners``, the ``repo_links`` among them, and ``collaborators``."""
    contribs = materialize(contributions(graph))
    # Each repository without an owner counts as a distinct owner.
    owners = graph.repos.select(
        col("id").alias("repo_id"), extract_owner("repo_name").alias("owner")
    )
    owner_count = count_distinct("owner") + count_if(isnull("owner"))
    contribs_with_owner = spread_join(contribs, owners, "repo_id")
    actor_counts = contribs_with_owner.groupBy("actor_id").agg(
        count("*").alias("repos"), owner_count.alias("owners")
    )
    internal_links = shared_groups(
        linked_pairs(graph, "repo"),
        contribs.selectExpr("repo_id AS member", "actor_id AS group"),
    )
    return (
        graph.actors.withColumnRenamed("id", "actor_id")
        .join(actor_counts, "actor_id", "left")
        .join(
            internal_links.groupBy("group").count().toDF("actor_id", "repo_links"),
            "actor_id",
            "left",
        )
        .join(
            degrees(linked_pairs(graph, "actor")).toDF("actor_id", "collaborators"),
            "actor_id",
            "left",
        )
        .fillna(0)
    )
