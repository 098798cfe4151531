"""Ordered threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples using FOIL information gain and pruned on the
remaining third. The examples it covers are removed before the next rule is learned (Cohen, "Fast
effective rule induction", 1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

MIN_SUPPORT = 3
MIN_PRECISION = 0.8

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. Unmatched rows are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return a column describing the first rule that matches a row's features, or null."""
        case_expr = None
        for rule, text in zip(self.rules, self.describe(), strict=True):
            matches = reduce(and_, (cond.holds(col(cond.feature)) for cond in rule))
            case_expr = (
                when(matches, text)
                if case_expr is None
                else case_expr.when(matches, text)
            )
        return lit(None).cast("string") if case_expr is None else case_expr

    def describe(self) -> list[str]:
        """Return a readable description of each rule, in evaluation order."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]


def fit_decision_list(
    examples: Examples,
    is_bad: np.ndarray,
    min_support: int = MIN_SUPPORT,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Fit a decision list that rejects bad examples.

    Rules are added as long as each covers at least ``min_support`` new bad examples with precision
    above ``min_precision``. Each of three stratified folds serves as the pruning set in turn, and
    the best rule that passes validation on its fold is added. Examples should be in random order.
    No rules are learned unless both classes are present.
    """

    def score_rule(indices: np.ndarray, rule: Rule) -> float:
        """Score a rule as its coverage times its precision margin over ``min_precision``."""
        covered = _coverage_mask(rule, examples, indices)
        return is_bad[covered].sum() - min_precision * len(covered)

    rules: list[Rule] = []
    remaining = np.arange(len(is_bad))
    while is_bad[remaining].any():
        by_label = remaining[np.argsort(is_bad[remaining], kind="stable")]
        candidates = []
        for fold in (slice(offset, None, 3) for offset in range(3)):
            grown, holdout = (
                _grow_rule(examples, is_bad, np.delete(by_label, fold)),
                by_label[fold],
            )
            prefixes = [grown[: end + 1] for end in range(len(grown))]
            if (
                prefixes
                and score_rule(
                    holdout, pruned := max(prefixes, key=partial(score_rule, holdout))
                )
                > 0
            ):
                candidates.append(pruned)
        rule = max(candidates, key=partial(score_rule, remaining), default=())
        covered = _coverage_mask(rule, examples, remaining)
        if (
            not rule
            or score_rule(remaining, rule) <= 0
            or is_bad[covered].sum() < min_support
        ):
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Rule, examples: Examples, indices: np.ndarray) -> np.ndarray:
    for condition in rule:
        indices = indices[condition.holds(examples[condition.feature][indices])]
    return indices


def _grow_rule(examples: Examples, is_bad: np.ndarray, indices: np.ndarray) -> Rule:
    """Add the highest-gain condition until no good example is covered or no split has any gain."""
    rule: Rule = ()
    while 0 < is_bad[indices].sum() < len(indices):
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[indices], is_bad[indices])
        ]
        if not splits:
            break
        rule += (max(splits)[-1],)
        indices = _coverage_mask(rule[-1:], examples, indices)
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split with positive gain in each direction.

    Each split is a tuple of (gain, relative margin, condition). The margin breaks ties.
    """
    order = np.argsort(values)
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    counts_below = cumulative_bad[split_indices], split_indices + 1
    counts_above = cumulative_bad[-1] - counts_below[0], len(values) - counts_below[1]
    splits = []
    for is_above, (n_bad, n_covered) in ((False, counts_below), (True, counts_above)):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        if len(gains) and gains.max() > 1e-9:
            low, high = values[split_indices[gains.argmax()] :][:2].tolist()
            condition = Condition(feature, is_above, (low + high) / 2)
            splits.append(
                (float(gains.max()), (high - low) / (values[-1] - values[0]), condition)
            )
    return splits
