"""Test site rules and check mined rules against a brute-force reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tallylake.llm.queries import SITE_RULES
from tallylake.llm.url_filters import RuleMiningConfig, classify_urls
from tallylake.operators.frames import create_local_df
from tests.llm.support import generate_words
from tests.support import sort_rows, rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(7)
    examples = []
    for n in range(1500):
        host = rng.choice(["casino", "news", "shop", "wiki"])
        path = rng.sample(["free", "pills", "sport", "cars", "tea"], 2)
        blocked = host == "casino" or set(path) == {"free", "pills"}
        examples.append(
            (f"http://{host}.org/{'-'.join(path)}/{n}", blocked ^ (n % 50 == 0))
        )
    return examples


@pytest.fixture(scope="module")
def mined(spark, labelled):
    edge_cases = [(None, True), ("http://news.org/", None), *[labelled[0]] * 500]
    return RuleMiningConfig().rules(
        create_local_df(spark, labelled + edge_cases, LABELLED_URL_SCHEMA)
    )


def mine_rules_by_brute_force(labelled):
    baskets = []
    for url, blocked in labelled:
        host, tld, *path = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        )
        baskets.append((tokens, blocked, [()]))
    total_counts = Counter()
    blocked_counts = Counter()
    while any(candidates for _, _, candidates in baskets):
        for tokens, blocked, candidates in baskets:
            candidates[:] = [
                (*itemset, token)
                for itemset in candidates
                for token in tokens
                if (token,) > itemset[-1:]
            ]
            total_counts.update(candidates)
            blocked_counts.update(candidates if blocked else [])
        for _, _, candidates in baskets:
            candidates[:] = [
                itemset for itemset in candidates if blocked_counts[itemset] >= 10
            ]
    confident_itemsets = {
        tokens
        for tokens, n in blocked_counts.items()
        if n >= 10 and n / total_counts[tokens] >= 0.9
    }
    return sort_rows(
        (
            list(tokens),
            blocked_counts[tokens],
            blocked_counts[tokens] / total_counts[tokens],
        )
        for tokens in confident_itemsets
        if all(
            confident_itemsets.isdisjoint(combinations(tokens, size))
            for size in range(len(tokens))
        )
    )


def test_mined_rules_are_minimal_confident_itemsets(mined, labelled):
    expected = mine_rules_by_brute_force(labelled)
    assert [tokens for tokens, *_ in expected] == [
        ["host:casino"],
        ["path:free", "path:pills"],
    ]
    assert rows(mined, "tokens", "support", "confidence") == expected


def test_mines_rules_from_least_predictive_tokens_of_long_urls(spark):
    rng = random.Random(3)
    filler = sorted(set(generate_words(2, 40)))

    def make_urls(count, words, n_filler, blocked):
        paths = (
            "/".join(words.split() + rng.sample(filler, n_filler)) for _ in range(count)
        )
        return [(f"http://a.org/{path}/{n}", blocked) for n, path in enumerate(paths)]

    labelled = [
        *make_urls(12, "free pills today", 25, True),
        *make_urls(4, "cheap loans", 25, True),
        *make_urls(6, "cheap loans", 0, True),
        *make_urls(7, "win big prize", 25, True),
        *make_urls(3, "win big prize", 0, True),
        *make_urls(9, "too rare", 25, True),
        *make_urls(12, "news", 25, False),
        *make_urls(40, "free cheap win big", 0, False),
        *make_urls(40, "pills today loans big prize", 0, False),
        *make_urls(40, "win prize", 0, False),
    ]
    expected = mine_rules_by_brute_force(labelled)
    rule_phrases = {" ".join(tokens).replace("path:", "") for tokens, *_ in expected}
    assert {"free pills", "free today", "cheap loans", "big prize win"} <= rule_phrases
    rules_df = RuleMiningConfig().rules(
        create_local_df(spark, labelled, LABELLED_URL_SCHEMA)
    )
    assert rows(rules_df, "tokens", "support", "confidence") == expected


@pytest.mark.parametrize(
    "mining", [RuleMiningConfig(), RuleMiningConfig(tree_tokens=2)]
)
def test_rule_length_is_not_capped(spark, mining):
    words = ["buy", "cheap", "pills", "right", "today"]
    paths = [
        "/".join(subset) for size in (4, 5) for subset in combinations(words, size)
    ]
    labelled = [
        (f"http://a.org/{p}/{n}", p == paths[-1]) for p in paths for n in range(12)
    ]
    rules_df = mining.rules(create_local_df(spark, labelled, LABELLED_URL_SCHEMA))
    assert rows(rules_df, "tokens", "support") == [
        ([f"path:{word}" for word in words], 12)
    ]


def test_applies_longest_site_rule_and_falls_back_to_mined_rules(spark, mined):
    expected = {
        "https://A.Example.com/en/x?a#b": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.com/EN/": ("casino.com", "/EN/", "com/", "allow"),
        "http://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "http://É.com?to=http://a.net/fr/": ("É.com", "", None, "allow"),
        "http://new-CASINO7.io#/x": ("new-casino7.io", "", None, "block"),
        "http://a.io/pills/for/free": ("a.io", "/pills/for/free", None, "block"),
        "http://a.io/casino/free": ("a.io", "/casino/free", None, "allow"),
        "casino.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_local_df(spark, [(url,) for url in expected] * 2, "url string")
    conflicting_cols_df = pages_df.selectExpr(
        "url", "1 AS Host", "2 AS site", "3 AS tokens", "4 AS verdict"
    )
    classified_df = classify_urls(conflicting_cols_df, SITE_RULES, mined)
    actual = rows(
        classified_df, "url", "host", "path", "rule", "verdict", "site", "tokens"
    )
    assert actual == sort_rows(
        [(url, *result, 2, 3) for url, result in expected.items()] * 2
    )


def test_long_urls_with_many_shared_tokens_are_mined_and_matched_without_truncation(
    spark,
):
    base_url = "http://a.org/" + "/".join(generate_words(1, 300))
    examples = [(f"{base_url}/{n}", True) for n in range(20)]
    examples += [(f"http://a.org/{n}", False) for n in range(20)]
    rules_df = RuleMiningConfig().rules(
        create_local_df(spark, examples, LABELLED_URL_SCHEMA)
    )
    padded_url = f"http://b.org/{'filler/' * 50_000}{base_url}"
    pages_df = create_local_df(spark, [(padded_url,), ("http://a.org/",)], "url string")
    assert rows(classify_urls(pages_df, [], rules_df), "host", "verdict") == [
        ("a.org", "allow"),
        ("b.org", "block"),
    ]


def test_empty_input_produces_no_rules_or_classifications(spark):
    empty_df = create_local_df(spark, [], LABELLED_URL_SCHEMA)
    rules_df = RuleMiningConfig().rules(empty_df)
    assert rows(rules_df) == rows(classify_urls(empty_df, SITE_RULES, rules_df)) == []
