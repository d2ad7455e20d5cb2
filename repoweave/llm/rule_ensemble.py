"""A sparse rule ensemble over numeric features (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. L1-regularized logistic regression then fits the rule weights, driving most to zero. The result is
a short, interpretable list of rules that compiles to a single column expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, lit, when

from repoweave.llm.training import fit_logistic, sigmoid

_LEARNING_RATE = 0.2
_MIN_SAMPLES_LEAF = 2


class Condition(NamedTuple):
    """A comparison of one feature against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping[str, np.ndarray] | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of feature names to arrays, or on a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    weights: dict[Rule, float]
    intercept: float

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        log_odds = aggregate(
            array(lit(self.intercept), *terms), lit(0.0), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-log_odds))


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit to 0/1 labels. The L1 penalty scales with the square root of the sample size, as the sampling noise does."""
    rules = sorted(
        set(_generate_tree_rules(features, labels, num_trees, max_depth, seed)),
        key=lambda rule: (len(rule), rule),
    )
    rule_matrix = np.array(
        [_evaluate_rule(rule, features) for rule in rules], np.float32
    ).reshape(len(rules), len(labels))
    weights, intercept = fit_logistic(
        lambda vector: vector.astype(np.float32) @ rule_matrix,
        lambda vector: (rule_matrix @ vector.astype(np.float32)).astype(float),
        labels,
        lasso=0.05 * np.sqrt(len(labels)),
    )
    ranked_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        {rules[index]: float(weights[index]) for index in ranked_indices}, intercept
    )


def _evaluate_rule(
    rule: Rule, features: Mapping[str, np.ndarray] | Column
) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_tree_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield rules from boosted trees. Each tree subsamples half the examples and features to diversify the rules."""
    rng = np.random.default_rng(seed)
    sort_orders = {name: values.argsort() for name, values in features.items()}
    margins = np.full(
        len(labels), np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, in_bag = labels - probs, rng.random(len(labels)) < 0.5
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask = node_mask & in_bag
            split_features = sampled_features if len(path) < max_depth else []
            splits = [
                (
                    *_find_best_split(
                        features[name],
                        residuals,
                        sort_orders[name][train_mask[sort_orders[name]]],
                    ),
                    name,
                )
                for name in split_features
            ]
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain < 1e-6:
                margins[node_mask] += (
                    _LEARNING_RATE
                    * residuals[train_mask].sum()
                    / (1 + (probs * (1 - probs))[train_mask].sum())
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield tuple(sorted((*path, condition)))


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, sorted_indices: np.ndarray
) -> tuple[float, float]:
    """Return the squared error reduction and threshold of the best split, given row indices sorted by value."""
    if len(sorted_indices) < 2 * _MIN_SAMPLES_LEAF:
        return 0.0, 0.0
    values = values[sorted_indices]
    residuals = residuals[sorted_indices]
    left_counts = np.arange(1, len(sorted_indices))
    gains = (
        np.cumsum(residuals - residuals.mean())[:-1] ** 2
        * len(sorted_indices)
        / (left_counts * left_counts[::-1])
    )
    gains *= (values[:-1] < values[1:]) & (
        np.minimum(left_counts, left_counts[::-1]) >= _MIN_SAMPLES_LEAF
    )
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())
