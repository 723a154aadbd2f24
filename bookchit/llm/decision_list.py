"""Decision lists: ordered rules, each a conjunction of threshold conditions, learned by sequential covering.

The learner follows IREP* (Fürnkranz and Widmer, 1994; Cohen, 1995). It grows a rule on two thirds of the examples by
FOIL's information gain, prunes it on the remaining third, removes the examples that the rule covers, and repeats.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_PRUNING_FRACTION = 1 / 3
_MAX_ATTEMPTS_PER_RULE = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``statistic > threshold`` if ``above`` is true, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature names to NumPy arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the positive and negative examples it covered when learned."""

    conditions: tuple[Condition, ...]
    positives: int = 0
    negatives: int = 0

    def holds(self, features):
        """Return whether all conditions hold."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a single ``CASE WHEN`` that returns the first matching rule as a string, or null if none matches."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, min_precision: float
) -> tuple[Rule, ...]:
    """Learn rules that predict positive ``labels``, each reaching ``min_precision`` on the examples not yet covered.

    Learning is deterministic. It stops when no positive examples remain or several consecutive random splits yield no
    qualifying rule. No rules are returned unless both classes are present.
    """
    rng = np.random.default_rng(0)
    rules = []
    failures = 0
    while labels.any() and failures < _MAX_ATTEMPTS_PER_RULE:
        is_holdout = rng.random(len(labels)) < _PRUNING_FRACTION
        pruning_set = _select_examples(features, is_holdout), labels[is_holdout]
        conditions = _prune_rule(
            _grow_rule(_select_examples(features, ~is_holdout), labels[~is_holdout]),
            *pruning_set,
        )
        is_covered = (
            Rule(conditions).holds(features)
            if conditions
            else np.zeros(len(labels), bool)
        )
        covered_labels = labels[is_covered]
        holdout_labels = labels[is_covered & is_holdout]
        # Count one extra false positive to reject rules supported by only one or two examples.
        if covered_labels.sum() < min_precision * (
            len(covered_labels) + 1
        ) or holdout_labels.sum() < min_precision * len(holdout_labels):
            failures += 1
            continue
        rules.append(
            Rule(conditions, int(covered_labels.sum()), int((~covered_labels).sum()))
        )
        features = _select_examples(features, ~is_covered)
        labels = labels[~is_covered]
        failures = 0
    return tuple(rules)


def _select_examples(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no negative examples or no gain is positive."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, labels)
        ]
        score, condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if score[0] <= 0:
            break
        conditions.append(condition)
        is_covered = condition.holds(features)
        features, labels = _select_examples(features, is_covered), labels[is_covered]
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best upper and lower bound for one feature, scored by gain with gap width as the tie-breaker."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_counts = np.cumsum(np.bincount(value_indices))[:-1]
    cum_positives = np.cumsum(np.bincount(value_indices, labels))[:-1]
    splits = []
    for above, n_covered, n_positive in (
        (False, cum_counts, cum_positives),
        (True, len(values) - cum_counts, labels.sum() - cum_positives),
    ):
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        best = gains.argmax()
        low, high = unique_values[best : best + 2].tolist()
        splits.append(
            (
                (gains[best], (high - low) / values.std()),
                Condition(name, above, _pick_round_threshold(low, high)),
            )
        )
    return splits


def _pick_round_threshold(low: float, high: float) -> float:
    """Pick a threshold near the midpoint with few significant digits, so that the rule is easy to read."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule with the best smoothed precision on the holdout examples."""

    def smoothed_precision(prefix: tuple[Condition, ...]) -> float:
        covered_labels = labels[Rule(prefix).holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (conditions[: length + 1] for length in range(len(conditions))),
        key=smoothed_precision,
        default=(),
    )
