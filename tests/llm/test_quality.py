"""Test text metrics against a Python reference and learned rules on held-out examples."""

import random
from collections import Counter

import numpy as np

from tallylake.llm.decision_lists import DecisionList, learn_decision_list
from tallylake.llm.quality import REPORTED_COLUMNS, fit_quality_rules, evaluate_quality
from tallylake.operators.frames import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    text,
    split_words,
)
from tests.support import rows


def compute_expected_metrics(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, base_failed, not base_failed


def test_metrics_match_python_reference(spark):
    rng = random.Random(8)
    fragments = ["a ", "b ", "c\n", "\n", " \n", "\r\n", "#<", "🚚\t", "\xa0", "A "]
    texts = ["".join(rng.choices(fragments, k=n % 130)) for n in range(500)]
    texts += [None, text(1, 49), text(1, 50), "a a a a", "a b " * 100_000]
    texts += [f"{text(2, 30)} {text(3, 60 - delta)} {text(2, 30)}" for delta in (0, 1)]
    quality_df = evaluate_quality(make_documents_df(spark, texts), DecisionList())
    expected = [
        (n, *compute_expected_metrics(content)) for n, content in enumerate(texts)
    ]
    assert (
        rows(quality_df, "doc_id", *REPORTED_COLUMNS, "base_failed", "kept") == expected
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(3)
    features = dict(zip("wxyz", rng.random((4, 6000))))
    is_bad = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    noisy_labels = is_bad ^ (rng.random(6000) < 0.05)
    model = learn_decision_list(
        {n: v[:4000] for n, v in features.items()}, noisy_labels[:4000]
    )
    assert len(model.rules) <= 3 and max(map(len, model.rules)) <= 4

    holdout_rows = zip(
        *(values[4000:].tolist() for values in [*features.values(), is_bad])
    )
    holdout_df = create_local_df(
        spark, holdout_rows, "w double, x double, y double, z double, bad boolean"
    )
    assert holdout_df.filter(model.reason().isNotNull() != holdout_df.bad).count() < 20


def test_learns_no_rules_from_random_or_constant_labels():
    rng = np.random.default_rng(4)
    features = {"x": rng.random(3000), "constant": np.ones(3000)}
    for is_bad in (rng.random(3000) < 0.2, np.zeros(3000, bool), np.ones(3000, bool)):
        assert learn_decision_list(features, is_bad) == DecisionList()


def test_rules_fitted_on_sample_reject_unlabelled_low_quality_documents(spark):
    formatters = [" ".join, " ".join, " | ".join, lambda words: " ".join(words).upper()]
    docs_df = make_documents_df(
        spark, [formatters[n % 4](generate_words(n, 80)) for n in range(400)]
    )
    labels = [(n, int(n % 4 < 2)) for n in range(200)] * 2 + [
        (201, None),
        (None, 0),
        (999, 0),
    ]
    rules = fit_quality_rules(
        docs_df, create_local_df(spark, labels, "doc_id long, quality int"), 120
    )
    results = collect_by_doc_id(evaluate_quality(docs_df, rules))
    assert [n for n in range(400) if results[n].kept] == [
        n for n in range(400) if n % 4 < 2
    ]
    assert results[399].reason == "capital_share > 0.5"
