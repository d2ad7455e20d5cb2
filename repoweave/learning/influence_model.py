"""Regression model that imputes missing repository influence from graph features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from repoweave.functions.numbers import is_finite
from repoweave.learning.features import repo_features
from repoweave.model import Graph
from repoweave.sources.commits import CommitLog
from repoweave.sources.scratch import materialize_with_metrics

# Counts and influence are long-tailed, so the model is linear in their logarithms.
_DEGREE_FEATURES = {
    "log_developers": "ln(1 + developers)",
    "log_repos_in": "ln(1 + repos_in + self_loop)",
}
_ALL_FEATURES = _DEGREE_FEATURES | {
    "log_repos_out": "ln(1 + repos_out)",
    "log_neighbours_in": "ln(1 + developers + repos_in)",
    "log_developer_weight": "ln(1 + developer_weight)",
    "log_repo_weight": "ln(1 + repo_weight)",
}

# Cap on log predictions so that exp() does not overflow a double.
_MAX_LOG = 709.0


def estimate_influence(graph: Graph, model_path: str) -> DataFrame:
    """Train a model, save it under ``model_path``, and return ``(id, split, influence, estimate)`` per repository.

    ``split`` is 'missing' if influence is null, non-finite or negative, 'test' for ids divisible by 5, which are
    held out for evaluation, and 'train' otherwise. If the training set is empty, every estimate is 0.
    """
    has_valid_label = is_finite("influence") & (col("influence") >= 0)
    split = (
        when(~has_valid_label, "missing")
        .when(col("id") % 5 == 0, "test")
        .otherwise("train")
    )
    features = (expr(formula).alias(name) for name, formula in _ALL_FEATURES.items())
    examples, counts = materialize_with_metrics(
        repo_features(graph).select("id", split.alias("split"), "influence", *features),
        train=count_if(col("split") == "train"),
    )
    if not counts["train"]:
        return examples.selectExpr("id", "split", "influence", "0D AS estimate")

    model = _select_best_model(
        examples.filter("split = 'train'").withColumn("label", log1p("influence")),
        counts["train"],
    )
    commit_log = CommitLog(graph.spark, model_path)
    commit_log.commit("replace", model.save)
    predictions = PipelineModel.load(commit_log.latest().path).transform(examples)
    estimate = expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_LOG)))
    return predictions.select("id", "split", "influence", estimate.alias("estimate"))


def _select_best_model(train_df: DataFrame, num_rows: int) -> PipelineModel:
    """Return a regression on all features, or on the two degree features alone if the rest would overfit."""

    def fit(features: dict[str, str]) -> PipelineModel:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return Pipeline(
            stages=[assembler, LinearRegression(solver="normal", regParam=1e-4)]
        ).fit(train_df)

    def penalised_error(model: PipelineModel) -> float:
        """Return a penalised MSE that ranks models the same way as the Bayesian information criterion (BIC)."""
        regression = model.stages[-1]
        return regression.summary.meanSquaredError * num_rows ** (
            regression.numFeatures / num_rows
        )

    return min(fit(_DEGREE_FEATURES), fit(_ALL_FEATURES), key=penalised_error)
