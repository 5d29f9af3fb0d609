"""A sparse rule ensemble (RuleFit), based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Shallow boosted trees generate candidate rules: the conditions on the path to each node. Logistic regression with an L1
(lasso) penalty then selects a small subset. The model is fitted on a small matrix and applied as a Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 40
TREE_DEPTH = 3
MIN_LEAF_ROWS = 3
LEARNING_RATE = 0.15
NEWTON_STEPS = 40
SWEEPS_PER_STEP = 10


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def test(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as a Spark expression over columns named after the features."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                lambda a, b: a & b,
                (condition.test(F.col(condition.feature)) for condition in rule),
            )
            log_odds += F.when(matches, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.test(features[condition.feature]) for condition in rule]
    )


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    is_valid = (values[1:] > values[:-1]) & (
        np.minimum(n_left, n_right) >= MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_right)
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def _leaves(
    features: Features, residuals: np.ndarray, rows: np.ndarray, path: Rule = ()
) -> Iterator[Rule]:
    """Grow a regression tree on the given rows, and yield the path to each of its leaves."""
    if len(path) < TREE_DEPTH and len(rows) >= 2 * MIN_LEAF_ROWS:
        gain, threshold, name = max(
            (*_best_split(x[rows], residuals[rows]), name)
            for name, x in features.items()
        )
        if gain > 1e-9:
            for branch in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                yield from _leaves(
                    features,
                    residuals,
                    rows[branch.test(features[name][rows])],
                    (*path, branch),
                )
            return
    if path:
        yield path


def _propose_rules(features: Features, labels: np.ndarray, seed: int) -> list[Rule]:
    """Generate a candidate rule per boosted tree node. Among rules that match the same rows, keep the shortest."""
    rng = np.random.default_rng(seed)
    residuals = labels - labels.mean()
    paths: set[Rule] = set()
    for _ in range(TREES):
        names = rng.choice(
            list(features), (2 * len(features) + 2) // 3, replace=False
        ).tolist()
        rows = np.flatnonzero(rng.random(len(labels)) < 0.7)
        for leaf in list(
            _leaves({name: features[name] for name in names}, residuals, rows)
        ):
            leaf_mask = _evaluate_rule(leaf, features)
            residuals[leaf_mask] -= LEARNING_RATE * residuals[leaf_mask].mean()
            paths.update(leaf[:depth] for depth in range(1, len(leaf) + 1))
    longest_first = sorted(paths, key=lambda rule: (-len(rule), rule))
    return list(
        {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in longest_first
        }.values()
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus a per-weight L1 penalty.

    Each Newton step builds a quadratic approximation of the loss and minimises it by coordinate descent.
    """
    means = design.mean(axis=0)
    centred = np.column_stack([np.ones(len(labels)), design - means]).astype(np.float32)
    penalties = [0.0, *penalties]
    weights = np.zeros(centred.shape[1], np.float32)
    for _ in range(NEWTON_STEPS):
        predicted = 0.5 + 0.5 * np.tanh(centred @ weights / 2)
        gradient = centred.T @ (predicted - labels).astype(np.float32)
        # The variance floor limits the step size when the classes are perfectly separable.
        hessian = centred.T @ (
            centred * np.maximum(predicted * (1 - predicted), 0.01)[:, None]
        )
        for _ in range(SWEEPS_PER_STEP):
            for i, penalty in enumerate(penalties):
                rho = weights[i] * hessian[i, i] - gradient[i]
                delta = (
                    np.sign(rho) * max(abs(rho) - penalty, 0) / hessian[i, i]
                    - weights[i]
                )
                if delta:
                    weights[i] += delta
                    gradient += delta * hessian[i]
    return float(weights[0] - means @ weights[1:]), weights[1:]


def fit_rule_ensemble(
    features: Features, labels: np.ndarray, penalty: float = 0.05, seed: int = 42
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. With no useful rules, it predicts the smoothed base rate (0.5 for empty input).

    The lasso penalty is `penalty` times the square root of the row count, so that it scales with sampling noise, and
    is slightly higher for longer rules.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    rules = _propose_rules(features, labels, seed) if n_positive and n_negative else []
    if not rules:
        return RuleEnsemble(float(np.log((n_positive + 1) / (n_negative + 1))), {})
    design = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    penalties = [
        penalty * np.sqrt(len(labels)) * (0.9 + 0.1 * len(rule)) for rule in rules
    ]
    intercept, weights = fit_lasso_logistic(design, labels, penalties)
    magnitude_order = np.argsort(-np.abs(weights), kind="stable")
    return RuleEnsemble(
        intercept, {rules[i]: float(weights[i]) for i in magnitude_order if weights[i]}
    )
