"""Exact Jaccard similarity join on customers' sets of purchased products ("ranges").

Two sets can only be similar if their rarest products overlap, so customers are joined on those
alone, and best sellers that everyone buys generate no candidates. This is prefix filtering (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008), which has no
false negatives. A set is never collected into a single row, so it can be of any size.

When customers far outnumber products, even the rarest product has many buyers. The join key is
then a combination of two or more products, which is still exact: the n-th product shared by two
similar sets is at most n - 1 positions beyond their prefixes.

Most candidates are false positives and are pruned before the shuffle. Each product flips one bit
of its set's signature, so the Hamming distance between two signatures is a lower bound on the size
of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020). This filter
also has no false negatives.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.running import SUM, with_running_aggregates
from tallylake.operators.sizing import can_broadcast, estimate_fanout_partitions
from tallylake.storage import Workspace, materialize, workspace

# Each extra product in the prefixes raises the required overlap by one, pruning false positives.
EXTRA_PRODUCTS = 2
# Products with more buyers than this are frequent, and are joined on combinations when cheaper.
CROWDED_BUYERS = 200
# Sets with more products than this are sorted across multiple tasks.
LARGE_RANGE = 100_000

_PAIR_COLUMNS = ["a", "b", "size_a", "size_b"]
_POSITION_COLUMNS = ["CustomerID", "place"]
# One column per 64-bit word of the bitmap signature.
_SIGNATURE_COLUMNS = ["bits0", "bits1"]


def _ceil_fraction_sql(fraction: Fraction, size: str) -> str:
    """Return SQL that computes ``ceil(fraction * size)`` using integer arithmetic."""
    return f"((({size}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _with_signatures(banded_sets: DataFrame) -> DataFrame:
    """Add each set's ``_SIGNATURE_COLUMNS``, which are null for sets split into bands."""
    bit_index_sql = f"int(pmod(xxhash64(ProductID), {64 * len(_SIGNATURE_COLUMNS)}))"
    for word_index, name in enumerate(_SIGNATURE_COLUMNS):
        mask_sql = f"if({bit_index_sql} div 64 = {word_index}, shiftleft(1L, {bit_index_sql} % 64), 0L)"
        signature_sql = f"bit_xor({mask_sql}) OVER (PARTITION BY CustomerID, band)"
        banded_sets = banded_sets.withColumn(
            name, F.expr(f"if(size > {LARGE_RANGE}, NULL, {signature_sql})")
        )
    return banded_sets


def _alias_signature_columns(side: str) -> list[str]:
    return [f"{name} AS {name}_{side}" for name in _SIGNATURE_COLUMNS]


def _rank_products_by_rarity(items: DataFrame, min_products: int) -> DataFrame:
    """Return each customer's distinct products with set ``size`` and rarity rank (``place``)."""
    valid_items = items.filter("CustomerID IS NOT NULL AND ProductID IS NOT NULL")
    purchases = materialize(
        valid_items.select("CustomerID", "ProductID").distinct(), "ranges"
    )
    buyer_counts = purchases.groupBy("ProductID").agg(F.expr("count(*) AS buyers"))
    purchases_with_counts = materialize(
        skew_join(purchases, buyer_counts, ["ProductID"]), "rated-ranges"
    )
    set_sizes = purchases_with_counts.groupBy("CustomerID").agg(
        F.expr("count(*) AS size"),
        F.expr(f"count_if(buyers <= {CROWDED_BUYERS}) AS uncrowded"),
    )
    set_sizes = materialize(set_sizes.filter(f"size >= {min_products}"), "range-sizes")
    # Any fixed global ordering is correct. This one follows popularity and splits into even bands.
    popularity_sql = f"floor(8 * log2(buyers)) + int(buyers > {CROWDED_BUYERS})"
    banded_sets = (
        skew_join(purchases_with_counts, set_sizes, ["CustomerID"], "inner")
        .selectExpr(
            "*", f"({popularity_sql}) * 1024 + pmod(hash(ProductID), 1024) AS rating"
        )
        .selectExpr("*", f"if(size > {LARGE_RANGE}, rating, 0) AS band")
    )
    ranked_sets = with_running_aggregates(
        banded_sets,
        {"place": "1"},
        SUM,
        ["band"],
        ["rating", "ProductID"],
        ["CustomerID"],
    )
    columns = [
        "ProductID",
        "CustomerID",
        "size",
        "uncrowded",
        "place",
        *_SIGNATURE_COLUMNS,
    ]
    return materialize(_with_signatures(ranked_sets).select(columns), "ordered-ranges")


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum overlap of two similar sets as a fraction of the sum of their sizes."""
    return threshold / (1 + threshold)


def _prefix_length_sql(threshold: Fraction, side: str) -> str:
    """Return SQL for the prefix length of the smaller set (side a) or the larger set (side b)."""
    overlap_ratio = 2 * _min_overlap_ratio(threshold) if side == "a" else threshold
    return f"(size - {_ceil_fraction_sql(overlap_ratio, 'size')} + 1)"


def _paired(a: DataFrame, b: DataFrame, key: str, threshold: Fraction) -> DataFrame:
    """Join on ``key``, drop self and mirrored pairs, and apply the size and bitmap filters."""
    if can_broadcast(b):
        a = a.repartition(estimate_fanout_partitions(a), "a")
    hamming_distance_sql = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in _SIGNATURE_COLUMNS
    )
    min_overlap_sql = _ceil_fraction_sql(
        _min_overlap_ratio(threshold), "size_a + size_b"
    )
    return (
        skew_join(a, b, [key], "inner")
        .filter("size_a < size_b OR size_a = size_b AND a < b")
        .filter(f"size_a >= {_ceil_fraction_sql(threshold, 'size_b')}")
        .filter(
            f"coalesce({hamming_distance_sql}, 0) <= size_a + size_b - 2 * {min_overlap_sql}"
        )
    )


def _find_rare_product_candidates(
    ranked_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs whose first shared product is rare, with their prefix ``matches``."""

    def select_prefixes(side: str) -> DataFrame:
        """Select each set's prefix, of which a similar set must share 1 + ``extra`` products."""
        length_sql = _prefix_length_sql(threshold, side)
        extra_sql = f"least(greatest(uncrowded - {length_sql}, 0), {EXTRA_PRODUCTS})"
        return ranked_sets.filter(
            f"place <= least({length_sql} + {extra_sql}, uncrowded)"
        ).selectExpr(
            "ProductID",
            f"CustomerID AS {side}",
            f"size AS size_{side}",
            f"place AS place_{side}",
            f"{extra_sql} AS extra_{side}",
            *_alias_signature_columns(side),
        )

    min_overlap_sql = _ceil_fraction_sql(
        _min_overlap_ratio(threshold), "size_a + size_b"
    )
    return (
        _paired(select_prefixes("a"), select_prefixes("b"), "ProductID", threshold)
        .groupBy(*_PAIR_COLUMNS, "extra_a", "extra_b")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("max(place_a) AS last_a"),
            F.expr("max(place_b) AS last_b"),
        )
        .filter(f"matches >= least(1 + extra_a, 1 + extra_b, {min_overlap_sql})")
        .filter(
            f"matches + least(size_a - last_a, size_b - last_b) >= {min_overlap_sql}"
        )
        .select(*_PAIR_COLUMNS, "matches", "last_a")
    )


def _combinations(
    ranked_sets: DataFrame, threshold: Fraction, longest: int, scratch: Workspace
) -> DataFrame:
    """Build a join ``key`` for each combination that starts with a frequent product in a prefix.

    A product's combinations are extended as long as extending costs less than the candidate pairs
    they generate and at least halves the pair count. The length with the fewest pairs is used.
    """
    stack_args = ", ".join(
        f"'{side}', {_prefix_length_sql(threshold, side)}" for side in "ab"
    )
    entries = (
        ranked_sets.selectExpr("*", f"stack(2, {stack_args}) AS (side, prefix)")
        .filter("place > uncrowded AND place <= prefix")
        .selectExpr(
            "*",
            "xxhash64(ProductID) AS key",
            "place AS first",
            "double('inf') AS pairs",
        )
    )
    all_entries, all_costs = [], []
    for length in range(1, longest + 1):
        entries = scratch.store(
            entries.withColumn("length", F.lit(length)), "combinations"
        )
        costs, metrics = scratch.store_and_measure(
            entries.groupBy("ProductID", "length", "key", F.expr("pairs AS before"))
            .agg(
                F.expr(
                    "double(count_if(side = 'a')) * (count_if(side = 'b') - 1) AS pairs"
                ),
                F.expr("sum(prefix + length - place) AS longer"),
            )
            .groupBy("ProductID", "length", "before")
            .agg(
                F.expr("sum(pairs) AS pairs"),
                F.expr("sum(pairs) BETWEEN sum(longer) AND before / 2 AS go_on"),
            ),
            "costs",
            go_on="any(go_on)",
        )
        all_entries.append(entries)
        all_costs.append(costs)
        if not metrics["go_on"]:
            break
        products_to_extend = costs.filter("go_on").select("ProductID", "pairs")
        entries = (
            skew_join(entries.drop("pairs"), products_to_extend, ["ProductID"], "inner")
            .withColumn(
                "place", F.expr("explode(sequence(place + 1, prefix + length))")
            )
            .join(
                ranked_sets.selectExpr("CustomerID", "place", "ProductID AS next"),
                _POSITION_COLUMNS,
            )
            .withColumn("key", F.xxhash64("key", "next"))
            .drop("next")
        )
    best_lengths = (
        union_all(all_costs)
        .groupBy("ProductID")
        .agg(F.expr("min_by(length, pairs) AS length"))
    )
    return skew_join(
        union_all(all_entries), best_lengths, ["ProductID", "length"], "left_semi"
    )


def _find_frequent_product_candidates(
    combinations: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs sharing a combination, counting only its first product as a match."""
    a, b = (combinations.filter(F.col("side") == side) for side in "ab")
    a = a.selectExpr(
        "key",
        "CustomerID AS a",
        "size AS size_a",
        "first AS last_a",
        *_alias_signature_columns("a"),
    )
    b = b.selectExpr(
        "key", "CustomerID AS b", "size AS size_b", *_alias_signature_columns("b")
    )
    return _paired(a, b, "key", threshold).selectExpr(
        *_PAIR_COLUMNS, "1L AS matches", "last_a"
    )


def similar_ranges(
    items: DataFrame, threshold: Fraction = Fraction(1, 2), min_products: int = 10
) -> DataFrame:
    """Return customer pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    Customers with fewer than ``min_products`` distinct products are excluded.
    """
    ranked_sets = _rank_products_by_rarity(items, min_products)
    min_overlap_sql = _ceil_fraction_sql(
        _min_overlap_ratio(threshold), "size_a + size_b"
    )
    guaranteed_overlap = max(
        math.ceil(2 * _min_overlap_ratio(threshold) * min_products), 1
    )
    with workspace(items.sparkSession, "similar-ranges") as scratch:
        combinations = _combinations(
            ranked_sets, threshold, guaranteed_overlap, scratch
        )
        candidates = scratch.keep(
            _find_rare_product_candidates(ranked_sets, threshold)
            .union(_find_frequent_product_candidates(combinations, threshold))
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                F.expr("min_by(matches, last_a) AS matches"),
                F.expr("min(last_a) AS last_a"),
            ),
            "candidates",
        )

    # Few customers appear in a candidate pair, so filter to their sets to reduce later shuffles.
    candidate_customers = candidates.selectExpr(
        "explode(array(a, b)) AS CustomerID"
    ).distinct()
    ranked_sets = ranked_sets.select(*_POSITION_COLUMNS, "ProductID")
    ranked_sets = skew_join(
        ranked_sets,
        materialize(candidate_customers, "paired"),
        ["CustomerID"],
        "left_semi",
    )
    ranked_sets = materialize(ranked_sets, "paired-ranges")

    # Products before the last match are already counted. The last match is included so that every
    # pair still has a row after the join.
    products_a = ranked_sets.selectExpr("CustomerID AS a", "ProductID", "place")
    products_b = ranked_sets.selectExpr("CustomerID AS b", "ProductID")
    suffixes = skew_join(candidates, products_a, ["a"], "inner").filter(
        "place >= last_a"
    )
    return (
        skew_join(suffixes, products_b, ["b", "ProductID"], "left_semi")
        .groupBy("a", "b", "size_a", "size_b", "matches")
        .agg(F.expr("matches - 1 + count(*) AS shared_products"))
        .filter(f"shared_products >= {min_overlap_sql}")
        .selectExpr(
            "least(a, b) AS customer_a",
            "greatest(a, b) AS customer_b",
            "shared_products",
            "shared_products / (size_a + size_b - shared_products) AS similarity",
        )
    )
