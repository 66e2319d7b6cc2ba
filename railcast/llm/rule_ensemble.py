"""Sparse rule ensembles, after Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Every path from the root of a shallow tree to one of its nodes is a rule: a conjunction of thresholds. A lasso
logistic regression over the rules of many boosted trees gives weight to few of them. The model is a short list that
people can read. It is fitted on a small sample, and scores any number of rows as one SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

# The threshold of each (input, comparison).
Rule = dict[tuple[int, str], float]

_COMPARISONS = {"<=": np.less_equal, ">": np.greater}
_SHRINKAGE = 0.1
_MIN_LEAF_ROWS = 2
_LASSO_STEPS = 2_000


@dataclass(frozen=True)
class EnsembleSettings:
    """The trees that propose rules, and the lasso ``penalty`` that thins them out."""

    trees: int = 40
    depth: int = 3
    penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """Log-odds are the ``intercept`` plus the weight of each of the ``rules``, SQL conditions, that a row meets."""

    intercept: float
    rules: dict[str, float]

    @classmethod
    def fit(
        cls,
        names: Sequence[str],
        inputs: np.ndarray,
        labels: np.ndarray,
        settings: EnsembleSettings,
    ) -> RuleEnsemble:
        """Learn 0/1 ``labels`` from finite ``inputs``, which have a column for each of ``names``.

        Unless both labels occur and some input varies there are no rules, and the score is the smoothed share of ones.
        """
        # Of rules that hold for the same rows, the shortest stays.
        by_rows: dict[bytes, Rule] = {}
        for rule in sorted(_generate_boosted_rules(inputs, labels, settings), key=len):
            by_rows.setdefault(_evaluate_rule(rule, inputs).tobytes(), rule)
        if not by_rows:
            return cls(
                math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)), {}
            )
        holding = np.column_stack([np.frombuffer(rows, bool) for rows in by_rows])
        intercept, *weights = fit_lasso_logistic(
            holding, labels, settings.penalty
        ).tolist()
        weighted = zip(by_rows.values(), weights)
        return cls(
            intercept,
            {_rule_to_sql(rule, names): weight for rule, weight in weighted if weight},
        )

    def probability(self) -> Column:
        """The probability of label 1, as an expression over the input columns."""
        terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()]
        return 1 / (1 + exp(-expr(_balanced_sum([f"{self.intercept!r}D", *terms]))))


def fit_lasso_logistic(
    holding: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """The intercept and the weights of boolean columns that minimise mean log-loss plus ``penalty`` times their size.

    This is accelerated proximal gradient descent. Rules tell few rows apart, so equal rows are merged first.
    """
    _, firsts, kinds = np.unique(
        np.packbits(holding, axis=1), axis=0, return_index=True, return_inverse=True
    )
    shares = np.bincount(kinds) / len(labels)
    ones = np.bincount(kinds, labels) / len(labels)
    means = holding.mean(axis=0)
    design = np.column_stack([np.ones(len(firsts)), holding[firsts] - means])
    step = 4 / np.linalg.eigvalsh(design.T * shares @ design)[-1]
    cuts = step * np.append(0, np.full(len(means), penalty))

    weights = ahead = np.zeros(len(cuts))
    for number in range(_LASSO_STEPS):
        chances = (1 + np.tanh(design @ ahead / 2)) / 2
        moved = ahead - step * ((shares * chances - ones) @ design)
        earlier = weights
        weights = moved - np.clip(moved, -cuts, cuts)
        ahead = weights + number / (number + 3) * (weights - earlier)
    return np.append(weights[0] - means @ weights[1:], weights[1:])


def _generate_boosted_rules(
    inputs: np.ndarray, labels: np.ndarray, settings: EnsembleSettings
) -> Iterator[Rule]:
    """The paths of trees that each fit, on a random half of the rows, what the trees before leave unexplained."""
    random = np.random.default_rng(settings.seed)
    residuals = labels.astype(float)
    for _ in range(settings.trees):
        is_drawn = random.random(len(labels)) < 0.5
        nodes = [({}, 0)]
        while nodes:
            rule, depth = nodes.pop()
            inside = _evaluate_rule(rule, inputs)
            seen = inside & is_drawn
            if depth < settings.depth and (
                split := _find_best_split(inputs[seen], residuals[seen], random)
            ):
                children = [
                    rule | {(split[0], comparison): split[1]}
                    for comparison in _COMPARISONS
                ]
                nodes += [(child, depth + 1) for child in children]
                yield from children
            elif depth:
                residuals[inside] -= _SHRINKAGE * residuals[seen].mean()


def _find_best_split(
    inputs: np.ndarray, residuals: np.ndarray, random: np.random.Generator
) -> tuple[int, float] | None:
    """The column and threshold that most reduce the squared error, among a random two thirds of the columns."""
    if len(residuals) < 2 * _MIN_LEAF_ROWS:
        return None
    columns = random.permutation(inputs.shape[1])[: math.ceil(2 / 3 * inputs.shape[1])]
    order = np.argsort(inputs[:, columns], axis=0, kind="stable")
    values = inputs[order, columns]
    n_left = np.arange(1, len(residuals))[:, None]
    gains = np.cumsum(residuals[order] - residuals.mean(), axis=0)[:-1] ** 2 * (
        1 / n_left + 1 / n_left[::-1]
    )
    gains *= ~np.isclose(values[:-1], values[1:]) & (
        np.minimum(n_left, n_left[::-1]) >= _MIN_LEAF_ROWS
    )
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    if gains[row, column] < 1e-9:
        return None
    return int(columns[column]), float(values[row : row + 2, column].mean())


def _evaluate_rule(rule: Rule, inputs: np.ndarray) -> np.ndarray:
    holds = np.ones(len(inputs), bool)
    for (column, comparison), threshold in rule.items():
        holds &= _COMPARISONS[comparison](inputs[:, column], threshold)
    return holds


def _rule_to_sql(rule: Rule, names: Sequence[str]) -> str:
    bounds = sorted(rule.items())
    return " AND ".join(
        f"{names[column]} {comparison} {threshold!r}D"
        for (column, comparison), threshold in bounds
    )


def _balanced_sum(terms: Sequence[str]) -> str:
    """A sum nested in halves; a plain chain of hundreds of terms is too deep for the analyzer."""
    middle = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )
