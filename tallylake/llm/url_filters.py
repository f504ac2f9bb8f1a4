"""URL classification using site rules, with mined association rules as the fallback.

The association rules are mined from labelled URLs. FP-growth finds the token itemsets that are
frequent among blocked URLs, and an itemset becomes a rule if it meets the confidence threshold
(Liu, Hsu and Ma, "Integrating classification and association rule mining", 1998).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.columns import OperatorInput, evaluate_once
from tallylake.llm.sieve import left_join_sparse, apply_bloom_filter
from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.storage import Workspace, materialize, workspace

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query. All are empty without ``://``."""
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, n) for n in (1, 2, 3)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path, query


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed with their component, such as ``host:casino``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}++"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def _match_token_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose ``tokens`` are a subset of its ``url_tokens``.

    Each rule's rarest token is the join key, which keeps the number of candidates per URL small.
    """
    postings = urls.select("*", F.explode("url_tokens").alias("rarest"))
    key = F.xxhash64("rarest").alias("key")
    postings = apply_bloom_filter(postings.select("*", key), rules.select(key), "key")
    candidates = skew_join(postings, rules, ["rarest"], "inner", spread_by=["url"])
    return candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)


def _with_url_tokens(urls: DataFrame) -> DataFrame:
    return urls.select(
        "*", evaluate_once(tokenize_url(F.col("url"))).alias("url_tokens")
    )


def _drop_subsumed_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's tokens."""
    subsets_sql = """explode(transform(
        sequence(0, shiftleft(1, size(tokens)) - 2),
        choice -> filter(tokens, (token, place) -> bit_get(choice, place) = 1))) AS part"""
    subsumed = rules.selectExpr("tokens", subsets_sql).join(
        rules.selectExpr("tokens AS part"), "part"
    )
    return rules.join(subsumed, "tokens", "left_anti")


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mining association rules from URL tokens.

    ``min_support``     minimum fraction of blocked URLs that a rule must match
    ``min_urls``        minimum number of blocked URLs that a rule must match
    ``min_confidence``  minimum fraction of the matching labelled URLs that must be blocked
    ``tree_tokens``     maximum frequent tokens per URL for FP-growth, which enumerates itemsets
                        of every length. Longer URLs are mined level-wise instead, so this only
                        affects performance.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.9
    tree_tokens: int = 12

    def _confident(self) -> Column:
        return F.col("hits") / F.col("n") >= self.min_confidence

    def _by_level(
        self, baskets: DataFrame, min_count: int, min_long_count: int, work: Workspace
    ) -> Iterator[DataFrame]:
        """Mine itemsets level-wise and yield those that meet the confidence threshold.

        An itemset must occur in at least ``min_count`` blocked baskets, ``min_long_count`` of them
        long. Each level extends the itemsets still below the threshold by one item, until none
        remain. An item that excludes no allowed URL cannot raise the confidence at this or any
        later level, so that extension is pruned.
        """
        extend_items_sql = """explode(transform(
            filter(basket, item -> coalesce(item > array_max(items), true)),
            item -> array_append(items, item))) AS items"""
        join_keys = ["url", "blocked"]
        candidates = baskets.selectExpr(
            *join_keys, "cast(array() AS array<bigint>) items", "-1L misses"
        )
        while True:
            candidates = candidates.join(baskets, join_keys).selectExpr(
                *join_keys, "is_long", "misses", extend_items_sql
            )
            frequent = (
                candidates.groupBy("items", "misses")
                .agg(
                    F.count("*").alias("n"),
                    F.count_if("blocked").alias("hits"),
                    F.expr("count_if(blocked AND is_long) AS long_hits"),
                )
                .filter(
                    f"hits >= {min_count} AND long_hits >= {min_long_count} AND n - hits != misses"
                )
                .select(
                    "items",
                    F.expr("n - hits AS misses"),
                    self._confident().alias("confident"),
                )
            )
            frequent, metrics = work.store_and_measure(
                frequent, "level", undecided="count_if(NOT confident)"
            )
            yield frequent.filter("confident").select("items")
            if not metrics["undecided"]:
                return
            candidates = candidates.select(*join_keys, "items")
            low_confidence = frequent.filter("NOT confident")
            candidates = work.store(
                skew_join(candidates, low_confidence, ["items"], "inner"), "held"
            )

    def _itemsets(
        self, baskets: DataFrame, min_count: int, work: Workspace
    ) -> Iterator[DataFrame]:
        """Yield DataFrames of candidate ``items`` that together include every minimal rule.

        The support threshold is split between short and long baskets. Any itemset that reaches
        ``min_count`` overall must reach the threshold of at least one of the two groups.
        """
        baskets, metrics = work.store_and_measure(
            baskets.withColumn("is_long", F.size("basket") > self.tree_tokens),
            "baskets",
            long="count_if(blocked AND is_long)",
            short="count_if(blocked AND NOT is_long)",
        )
        long_quota = min(metrics["long"], min_count // 2)
        if metrics["short"] >= min_count - long_quota:
            fp_growth = FPGrowth(
                itemsCol="basket",
                minSupport=(min_count - long_quota - 0.5) / metrics["short"],
            )
            itemsets = fp_growth.fit(
                baskets.filter("blocked AND NOT is_long")
            ).freqItemsets
            yield itemsets.select(F.sort_array("items").alias("items"))
        if metrics["long"] > long_quota:
            yield from self._by_level(baskets, min_count, long_quota + 1, work)

    def _spelled_out(
        self, itemsets: DataFrame, max_length: int, frequent_tokens: DataFrame
    ) -> DataFrame:
        """Expand ``items`` into every corresponding ``tokens`` array, with its ``rarest`` token."""
        token_cols = [f"token_{index}" for index in range(max_length)]
        for index, col_name in enumerate(token_cols):
            tokens = frequent_tokens.select(
                "item", F.struct("n", "token").alias(col_name)
            )
            itemsets = skew_join(
                itemsets.withColumn("item", F.get("items", index)), tokens, ["item"]
            )
        token_structs = F.array_compact(F.array(*token_cols))
        rarest = F.array_min(token_structs)["token"].alias("rarest")
        return itemsets.select(
            F.sort_array(token_structs["token"]).alias("tokens"), rarest
        )

    def _combinations(
        self, examples: DataFrame, min_count: int, work: Workspace
    ) -> DataFrame:
        """Return candidate combinations of ``tokens`` that include every minimal rule.

        A minimal rule never has two tokens that occur in exactly the same URLs, so those are mined
        as one ``item``. It also never extends a token that meets the confidence threshold by
        itself, so such tokens are excluded from the baskets.
        """
        postings = examples.select(
            "url", "blocked", F.explode("url_tokens").alias("token")
        )
        token_counts = postings.groupBy("token").agg(
            F.count("*").alias("n"),
            F.count_if("blocked").alias("hits"),
            F.bit_xor(F.xxhash64("url", "blocked")).alias("item"),
        )
        frequent_tokens = work.store(
            token_counts.filter(F.col("hits") >= min_count), "tokens"
        )
        is_confident = self._confident()
        baskets = (
            skew_join(
                postings, frequent_tokens.filter(~is_confident), ["token"], "inner"
            )
            .groupBy("url", "blocked")
            .agg(F.collect_set("item").alias("basket"))
        )
        singletons = frequent_tokens.filter(is_confident).select(
            F.array("item").alias("items")
        )
        itemsets = union_all(
            [singletons, *self._itemsets(baskets, min_count, work)]
        ).distinct()
        itemsets, metrics = work.store_and_measure(
            itemsets, "itemsets", longest="max(size(items))"
        )
        return self._spelled_out(itemsets, metrics["longest"] or 1, frequent_tokens)

    def rules(self, labelled_urls: DataFrame) -> DataFrame:
        """Mine association rules from a DataFrame with ``url`` and boolean ``blocked`` columns.

        Each rule has ``tokens``, its ``rarest`` token, ``support`` as a count, and ``confidence``.
        Rows with nulls are dropped and the rest are deduplicated. The result is empty if there are
        too few blocked URLs.
        """
        urls = OperatorInput(labelled_urls, "url", "blocked").rows.select(
            "url", "blocked"
        )
        with workspace(labelled_urls.sparkSession, "url-rules") as work:
            examples, metrics = work.store_and_measure(
                _with_url_tokens(urls.dropna().distinct()),
                "examples",
                blocked="count_if(blocked)",
            )
            min_count = max(
                self.min_urls, math.ceil(self.min_support * metrics["blocked"]), 1
            )
            candidates = work.store(
                self._combinations(examples, min_count, work), "combinations"
            )
            rules = (
                _match_token_rules(examples, candidates)
                .groupBy("tokens", "rarest")
                .agg(
                    F.count_if("blocked").alias("support"),
                    F.expr("avg(int(blocked)) AS confidence"),
                )
                .filter(
                    (F.col("support") >= min_count)
                    & (F.col("confidence") >= self.min_confidence)
                )
            )
            return work.keep(
                _drop_subsumed_rules(work.store(rules, "confident")), "url-rules"
            )


def _match_site_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    host, path = F.col("host"), F.col("path")
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        best_match = best_match.when(
            is_match, F.struct(name.alias("name"), verdict.alias("verdict"))
        )
    return best_match


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` (allow or block) of each ``url``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise the URL
    is blocked if it matches any of ``mined_rules``, and ``mined_rule`` reports the best match by
    confidence, then support. Null or malformed URLs match nothing and are allowed. Identical URLs
    get the same result.
    """
    source = OperatorInput(pages, "url")
    host, path, _ = split_url(F.col("url"))
    urls = source.rows.withColumns({"host": host, "path": path})
    urls = urls.withColumn("site", _match_site_rule(site_rules))
    rule_name = F.array_join("tokens", " & ").alias("name")
    best_rule = F.max(F.struct("confidence", "support", rule_name))
    blocked_urls = (
        _match_token_rules(
            _with_url_tokens(urls.filter("site IS NULL").select("url")), mined_rules
        )
        .groupBy("url")
        .agg(best_rule["name"].alias("mined_rule"))
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return source.restore(
        left_join_sparse(
            urls, materialize(blocked_urls, "blocked-urls"), "url", salted=True
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("site.name"),
        verdict=F.coalesce("site.verdict", mined_verdict),
        mined_rule=F.col("mined_rule"),
    )
