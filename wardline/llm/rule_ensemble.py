"""A sparse rule ensemble (RuleFit; Friedman and Popescu, Annals of Applied Statistics 2008).

Candidate rules are the decision paths of shallow gradient-boosted trees. L1-regularised (lasso)
logistic regression selects a small subset, which is compiled into one Spark column expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

from wardline.errors import ConvergenceError

_BINS = 64
_LEARNING_RATE = 0.1
_TOLERANCE = 2e-5
_MAX_NEWTON_STEPS = 500
_SWEEPS_PER_STEP = 30


class Condition(NamedTuple):
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


class Rule(NamedTuple):
    """A rule that adds its weight to a row's log-odds when all its conditions are met."""

    conditions: Conjunction
    weight: float

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model: a log-odds intercept and rules sorted by descending absolute weight."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native expression over a struct of features."""
        terms = [lit(self.intercept)]
        for conditions, weight in self.rules:
            predicates = (
                condition.holds(features[condition.statistic])
                for condition in conditions
            )
            terms.append(reduce(operator.and_, predicates).cast("double") * weight)
        # Sum pairwise to keep the expression tree shallow, even with many rules.
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def to_json(self) -> str:
        """Serialise the model to JSON so it can be reused to score other corpora."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> RuleEnsemble:
        """Deserialise a model produced by `to_json`."""
        payload = json.loads(json_str)
        rules = (
            Rule(tuple(map(Condition._make, path)), weight)
            for path, weight in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for the number and length of candidate rules and the L1 penalty."""

    n_trees: int = 40
    max_conditions: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.001
    seed: int = 0


def fit_rule_ensemble(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels and a feature matrix with columns `feature_names`.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    prior_logit = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior_logit)
    columns = dict(zip(feature_names, features.T, strict=True))
    candidates: dict[bytes, tuple[Conjunction, np.ndarray]] = {}
    for path in sorted(
        _BoostedTrees(columns, settings).paths(labels, prior_logit), key=len
    ):
        matches = np.all(
            [condition.holds(columns[condition.statistic]) for condition in path],
            axis=0,
        )
        # Deduplicate rules that split the rows identically, keeping the shortest.
        candidates.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), (path, matches)
        )
    if not candidates:
        return RuleEnsemble(prior_logit)
    paths, matches = zip(*candidates.values(), strict=True)
    intercept, *weights = lasso_logistic(
        np.column_stack(matches), labels, settings.penalty
    ).tolist()
    rules = [
        Rule(path, weight)
        for path, weight in zip(paths, weights, strict=True)
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise mean log loss plus `penalty` * L1(weights).

    Each proximal Newton step minimises a quadratic approximation of the loss by coordinate
    descent, then backtracks if the true objective would increase.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    penalties = np.append(0.0, np.full(features.shape[1], penalty))

    def compute_objective(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return np.mean(np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) / len(labels)
        if (
            np.abs(_soft_threshold(weights - gradient, penalties) - weights).max()
            < _TOLERANCE
        ):
            return weights
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = design_matrix[:, active]
        scaled *= np.sqrt((probs * (1 - probs) + 1e-6) / len(labels))[:, None]
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        current_objective = compute_objective(weights)
        while compute_objective(weights + step) > current_objective:
            step /= 2
        weights = weights + step
    raise ConvergenceError("the rules' weights did not settle; raise the penalty")


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from `initial_weights` towards the minimum of an L1-penalised quadratic."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS_PER_STEP):
        for i, row in enumerate(hessian):
            new_weight = (
                _soft_threshold(weights[i] * row[i] - gradient[i], penalties[i])
                / row[i]
            )
            gradient += (new_weight - weights[i]) * row
            weights[i] = new_weight
    return weights - initial_weights


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _BoostedTrees:
    """Histogram-based gradient-boosted trees, each fit on a random half of rows and features."""

    def __init__(
        self, columns: dict[str, np.ndarray], settings: EnsembleSettings
    ) -> None:
        self.columns, self.settings = columns, settings
        quantiles = np.linspace(0, 1, _BINS + 1)[1:-1]
        self.bins = {
            name: np.searchsorted(np.quantile(values, quantiles), values)
            for name, values in columns.items()
        }

    def paths(self, labels: np.ndarray, prior_logit: float) -> Iterator[Conjunction]:
        """Fit the trees and yield the decision path to every non-root node."""
        rng = np.random.default_rng(self.settings.seed)
        logits = np.full(len(labels), prior_logit)
        for _ in range(self.settings.n_trees):
            probs = _sigmoid(logits)
            sample_mask = rng.random(len(labels)) < 0.5
            gradient_stats = (
                np.stack([labels - probs, probs * (1 - probs), sample_mask])
                * sample_mask
            )
            feature_names = rng.permutation(list(self.columns))[
                : (len(self.columns) + 1) // 2
            ].tolist()
            nodes: list[tuple[Conjunction, np.ndarray]] = [((), np.arange(len(labels)))]
            while nodes:
                path, rows = nodes.pop()
                can_split = len(path) < self.settings.max_conditions
                split = (
                    self._best_split(rows, feature_names, gradient_stats[:, rows])
                    if can_split
                    else None
                )
                if split is None:
                    residual_sum, hessian_sum, _ = gradient_stats[:, rows].sum(axis=1)
                    logits[rows] += _LEARNING_RATE * residual_sum / (hessian_sum + 1)
                    continue
                for condition in (split, split._replace(above=False)):
                    yield (*path, condition)
                    child_mask = condition.holds(
                        self.columns[condition.statistic][rows]
                    )
                    nodes.append(((*path, condition), rows[child_mask]))

    def _best_split(
        self, rows: np.ndarray, feature_names: list[str], gradient_stats: np.ndarray
    ) -> Condition | None:
        """Return the valid split with the highest positive gain, or None if there is none.

        `gradient_stats` holds each row's residual, Hessian (variance) and subsample indicator.
        """

        def score_node(totals: np.ndarray) -> np.ndarray:
            return totals[0] ** 2 / (totals[1] + 1)

        best_split, best_gain = None, 0.0
        for name in feature_names:
            bins = self.bins[name][rows]
            left = np.cumsum(
                [np.bincount(bins, stat, _BINS) for stat in gradient_stats], axis=1
            )
            right = left[:, -1:] - left
            has_min_rows = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
            gains = np.where(
                has_min_rows,
                score_node(left) + score_node(right) - score_node(left[:, -1]),
                0,
            )
            if gains.max() > best_gain:
                values = self.columns[name][rows]
                left_mask = bins <= gains.argmax()
                threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
                best_split = Condition(name, True, float(threshold))
                best_gain = gains.max()
        return best_split
