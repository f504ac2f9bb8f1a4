"""Quality filtering with two fixed base rules, followed by rules learned from labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import OperatorInput
from tallylake.llm.decision_lists import DecisionList, learn_decision_list
from tallylake.llm.sampling import hash_sample
from tallylake.llm.text_statistics import FEATURES, with_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn additional quality rules from ``labels``, which has ``doc_id`` and ``quality`` (0 if bad).

    Uses at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``. Null labels
    and labels with no matching document are ignored, and duplicate rows count once. No rules are
    learned unless there are both good and bad examples.
    """
    binary_labels = OperatorInput(labels, "doc_id", "quality").rows.selectExpr(
        "doc_id", "quality = 0 AS bad"
    )
    sampled_labels = hash_sample(
        binary_labels.dropna().distinct(), max_examples, F.col("doc_id")
    )
    labelled_docs = OperatorInput(docs, "doc_id", "text").rows.join(
        F.broadcast(sampled_labels), "doc_id"
    )
    training_rows = (
        with_statistics(labelled_docs)
        .filter(~_fails_base_rules())
        .select("doc_id", "bad", *FEATURES)
        .distinct()
        .orderBy(F.hash("doc_id"), "bad", *FEATURES)
        .take(max_examples)
    )
    features = {
        name: np.array([row[name] for row in training_rows]) for name in FEATURES
    }
    return learn_decision_list(
        features, np.array([row["bad"] for row in training_rows], bool)
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``REPORTED_COLUMNS`` counts, ``base_failed``, ``kept`` and any rejection ``reason``.

    A document fails the base rules if it has fewer than 50 words, or if over half of its words are
    in repeated trigrams. A null text has no words. Rows are evaluated independently, without a
    shuffle.
    """
    source = OperatorInput(docs, "text")
    reason = (
        F.when(F.col("n_words") < MIN_WORDS, "too short")
        .when(_fails_base_rules(), "too repetitive")
        .otherwise(rules.reason())
    )
    return source.restore(
        with_statistics(source.rows),
        **{name: F.col(name) for name in REPORTED_COLUMNS},
        base_failed=_fails_base_rules(),
        kept=reason.isNull(),
        reason=reason,
    )
