"""Ordered threshold rules, learned by sequential covering and applied as a CASE expression.

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other
third. The examples that it covers are set aside, and the next rule is learned from the rest (Cohen,
"Fast effective rule induction", 1995).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = dict[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    """``feature > value`` if ``above``, else ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, values):
        """Whether it holds for the feature's ``values``, an array or a column."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules for rejecting a row. The first that applies gives the reason."""

    rules: tuple[Rule, ...] = ()

    def reason(self) -> Column:
        """The first rule that applies, in words, or null."""
        reason = F.when(F.lit(False), "")
        for rule in self.rules:
            applies = reduce(and_, (test.holds(F.col(test.feature)) for test in rule))
            reason = reason.when(applies, " AND ".join(map(str, rule)))
        return reason


def _coverage_mask(rule: Sequence[Threshold], examples: Examples) -> np.ndarray:
    return reduce(and_, (test.holds(examples[test.feature]) for test in rule))


def _find_best_threshold(
    examples: Examples, bad: np.ndarray, among: np.ndarray
) -> Threshold | None:
    """The threshold with the greatest FOIL information gain, halfway between two values."""
    best, best_gain = None, 0.0
    purity = np.log(bad[among].mean())
    for feature, column in examples.items():
        values, place = np.unique(column[among], return_inverse=True)
        bad_below = np.cumsum(np.bincount(place, bad[among]))
        all_below = np.cumsum(np.bincount(place))
        sides = {
            True: (bad_below[-1] - bad_below[:-1], all_below[-1] - all_below[:-1]),
            False: (bad_below[:-1], all_below[:-1]),
        }
        for above, (hits, covered) in sides.items():
            gains = hits * (np.log(np.maximum(hits, 1) / covered) - purity)
            if gains.max(initial=0) > best_gain:
                cut, best_gain = gains.argmax(), gains.max()
                best = Threshold(feature, above, float(values[cut : cut + 2].mean()))
    return best


def _grow_rule(examples: Examples, bad: np.ndarray, among: np.ndarray) -> Rule:
    rule = ()
    while bad[among].any() and (test := _find_best_threshold(examples, bad, among)):
        rule += (test,)
        among = among & _coverage_mask([test], examples)
    return rule


def _prune_rule(
    rule: Rule, examples: Examples, bad: np.ndarray, among: np.ndarray
) -> Rule:
    """The shortest beginning of ``rule`` that does best on examples it was not grown on."""

    def worth(beginning: Rule) -> int:
        covered = bad[among & _coverage_mask(beginning, examples)]
        return 2 * covered.sum() - len(covered)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=worth)


def learn_decision_list(
    examples: Examples,
    bad: np.ndarray,
    min_precision: float = 0.8,
    min_examples: int = 3,
) -> DecisionList:
    """Rules that cover the ``bad`` examples, which should come in random order.

    Learning ends at the first rule that covers fewer than ``min_examples`` bad ones, none of those
    set aside for pruning, or among whose examples less than ``min_precision`` are bad.
    """
    rules = []
    left = np.ones(len(bad), bool)
    for_pruning = np.arange(len(bad)) % 3 == 2
    while grown := _grow_rule(examples, bad, left & ~for_pruning):
        rule = _prune_rule(grown, examples, bad, left & for_pruning)
        covered = left & _coverage_mask(rule, examples)
        unseen = bad[covered & for_pruning]
        if bad[covered].sum() < max(
            min_examples, min_precision * covered.sum()
        ) or 2 * unseen.sum() <= len(unseen):
            break
        rules.append(rule)
        left &= ~covered
    return DecisionList(tuple(rules))
