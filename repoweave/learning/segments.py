"""Repository segmentation using k-means on developer and neighbouring repository counts."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log1p,
    sequence,
)

from repoweave.learning.features import repo_features
from repoweave.model import Graph
from repoweave.operators.skew import spread_join
from repoweave.sources.scratch import materialize, materialize_with_metrics

_COUNT_COLUMNS = ["developers", "repos_in", "repos_out"]

# Spark's k-means initialization ignores weights, so each point is replicated into rows that each carry
# at most 1 / _PARTS of the total weight.
_PARTS = 5000


class Segments(NamedTuple):
    """The ``segment`` of each repository, and each segment's size and centroid in ln(1 + count) space."""

    repos: DataFrame
    centres: DataFrame


def cluster_repos(graph: Graph, num_segments: int = 8, num_runs: int = 3) -> Segments:
    """Cluster the repositories on ln(1 + count), keeping the lowest-cost model of ``num_runs`` runs.

    Most repositories share their three counts with many others. The model is therefore fitted to the
    distinct points, weighted by frequency, which optimizes the same objective on a table that barely grows.
    """
    repos = materialize(repo_features(graph).select("id", *_COUNT_COLUMNS))
    point_counts, totals = materialize_with_metrics(
        repos.groupBy(*_COUNT_COLUMNS).count(), points=count("*"), repos=F.sum("count")
    )
    points = point_counts.withColumn(
        "features", array_to_vector(array(*map(log1p, _COUNT_COLUMNS)))
    )
    if totals["points"] > 1:
        num_replicas = ceil(col("count") * (_PARTS / totals["repos"]))
        weight = (col("count") / num_replicas).alias("weight")
        train_df = points.select(
            "features", weight, explode(sequence(lit(1), num_replicas))
        )
        # The default block solver fails when there are fewer points than segments.
        kmeans = KMeans(
            k=num_segments,
            weightCol="weight",
            predictionCol="segment",
            maxIter=40,
            tol=1e-2,
            solver="row",
        )
        models = (kmeans.setSeed(seed).fit(train_df) for seed in range(num_runs))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    else:
        assignments = points.withColumn("segment", lit(0))

    means = (
        expr(f"sum(count * ln(1 + {name})) / sum(count) AS log_{name}")
        for name in _COUNT_COLUMNS
    )
    return Segments(
        repos=spread_join(
            repos, assignments.select(*_COUNT_COLUMNS, "segment"), _COUNT_COLUMNS
        ),
        centres=assignments.groupBy("segment").agg(
            F.sum("count").alias("size"), *means
        ),
    )
