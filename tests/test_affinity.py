"""Test co-occurrences, connected components and similarity against brute force and at scale."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallylake.affinity import similarity
from tallylake.affinity.itemsets import count_co_occurrences
from tallylake.affinity.network import find_connected_components
from tallylake.operators.frames import create_local_df
from tallylake.operators.hot_keys import repeated_lookup
from tests.support import get_executed_plan, rows, stages_run


def collect_pair_counts(spark, product_sets, min_orders, **options):
    baskets_df = create_local_df(
        spark, [(products,) for products in product_sets], "products array<bigint>"
    )
    pairs_df = count_co_occurrences(
        baskets_df, max(map(len, product_sets)), min_orders, **options
    )
    return rows(pairs_df, "product_a", "product_b", "orders_both")


@pytest.mark.parametrize(("min_orders", "tile"), [(1, 4), (3, 4), (3, 25)])
def test_counts_all_pairs_in_large_baskets(spark, min_orders, tile):
    rng = random.Random(5)
    sizes = [1, 2, 3, 4] * 30 + [5, 9, 9, 14, 20, 33]
    product_sets = [sorted(rng.sample(range(40), size)) for size in sizes]
    product_sets += [
        product_sets[-2],
        product_sets[-4],
        product_sets[-4],
        product_sets[0],
    ]
    counts = Counter(
        pair for products in product_sets for pair in combinations(products, 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_orders
    )
    assert collect_pair_counts(spark, product_sets, min_orders, tile=tile) == expected


def test_full_catalogue_orders_avoid_pair_explosion(spark):
    all_products = list(range(100_000))
    product_sets = [all_products, all_products[1:], [0, 1], [1, 99_999]]
    assert collect_pair_counts(spark, product_sets, 3) == [(1, 99_999, 3)]


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1500))]
    products = [(product,) for product in [*chain, *range(1000, 1501), -7]]
    components_df = find_connected_components(
        create_local_df(spark, products, "ProductID bigint"),
        create_local_df(spark, edges, "product_a bigint, product_b bigint"),
    )
    sizes = rows(components_df.groupBy("group_id", "group_size").count())
    assert sizes == [(-7, 1, 1), (0, 300, 300), (1000, 501, 501)]


@pytest.mark.parametrize("node", ["id % 500", "if(id % 2 = 0, 0, id % 500)"])
def test_repeated_lookup_does_not_broadcast_scores_or_shuffle_edges(spark, node):
    edges_df = spark.range(20_000).selectExpr(f"{node} AS node", "id AS neighbour")
    scores_df = spark.range(500).selectExpr("id AS node", "2 AS offer")
    with repeated_lookup(edges_df, ["node"]) as join_to_edges:
        assert rows(join_to_edges(scores_df).selectExpr("sum(offer)")) == [(40_000,)]
        with stages_run(spark) as stages:
            plan = get_executed_plan(join_to_edges(scores_df))
    assert "SortMergeJoin [node" in plan and "BroadcastHashJoin [node" not in plan
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10)])
def test_similarity_join_matches_brute_force(spark, monkeypatch, threshold):
    # Lower the limits so half of the product sets count as large and half of the products as hot.
    monkeypatch.setattr(similarity, "LARGE_RANGE", 20)
    monkeypatch.setattr(similarity, "CROWDED_BUYERS", 54)
    rng = random.Random(9)
    product_sets = {
        customer: set(rng.sample(range(40), rng.randint(1, 35)))
        for customer in range(120)
    }
    product_sets[-1] = product_sets[5]
    purchases = [
        (customer, product)
        for customer, products in product_sets.items()
        for product in products
    ]
    purchases += [*purchases[:50], (None, 1), (1, None)]
    items_df = create_local_df(spark, purchases, "CustomerID bigint, ProductID bigint")
    expected = [
        (a, b, len(product_sets[a] & product_sets[b]))
        for a, b in combinations(
            sorted(key for key in product_sets if len(product_sets[key]) >= 2), 2
        )
        if Fraction(
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] | product_sets[b]),
        )
        >= threshold
    ]
    similar_df = similarity.similar_ranges(items_df, threshold, min_products=2)
    assert rows(similar_df, "customer_a", "customer_b", "shared_products") == expected


def test_similarity_join_limits_candidates_when_customers_outnumber_products(
    spark, monkeypatch
):
    # Each product set is 20 random draws from 500 products. Those of customers 0-49 are duplicated.
    items_df = spark.range(20_050 * 20).selectExpr(
        "id div 20 AS CustomerID", "pmod(xxhash64(id % 400000), 500) AS ProductID"
    )
    join_row_counts = []
    original_paired = similarity._paired

    def paired_spy(left_df, right_df, key, threshold):
        counts_df = (
            left_df.groupBy(key)
            .count()
            .join(right_df.groupBy(key).count().toDF(key, "others"), key)
        )
        join_row_counts.append(
            counts_df.selectExpr("sum(count * others)").first()[0] or 0
        )
        return original_paired(left_df, right_df, key, threshold)

    monkeypatch.setattr(similarity, "_paired", paired_spy)
    actual = rows(
        similarity.similar_ranges(items_df), "customer_a", "customer_b", "similarity"
    )
    assert actual == [(customer, 20_000 + customer, 1) for customer in range(50)]
    # Using a single product as the join key would produce over 90 million rows.
    assert sum(join_row_counts) < 6_000_000


def test_false_positive_candidates_are_filtered_before_shuffle(spark, monkeypatch):
    # Each product set is 30 random draws from 2,000 products. Those of customers 0-19 are duplicated.
    items_df = spark.range(2020 * 30).selectExpr(
        "id div 30 AS CustomerID", "pmod(xxhash64(id % 60000), 2000) AS ProductID"
    )
    candidate_counts = []
    original_paired = similarity._paired

    def paired_spy(*args):
        candidates_df = original_paired(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(similarity, "_paired", paired_spy)
    actual = rows(
        similarity.similar_ranges(items_df), "customer_a", "customer_b", "similarity"
    )
    assert actual == [(customer, 2000 + customer, 1) for customer in range(20)]
    assert sum(candidate_counts) < 1000
