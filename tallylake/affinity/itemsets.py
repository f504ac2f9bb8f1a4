"""Exact product co-occurrence counts, association rules and frequent itemsets."""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.baskets import with_product_set
from tallylake.operators.frames import create_empty_df, union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.sizing import estimate_fanout_partitions
from tallylake.session import run_concurrently
from tallylake.storage import materialize, materialize_with_metrics

# Sets up to this size produce few enough pairs to be exploded without repartitioning.
MAX_SMALL_SET_SIZE = 16
# Maximum number of products on each side of a cross product that a task computes at one time.
TILE_SIZE = 512


@dataclass(frozen=True)
class ProductSets:
    """Materialized ``rows`` with each order's sorted, distinct, non-null IDs in ``products``.

    ``orders`` is the number of sets, all non-empty, and ``largest`` is the maximum set size.
    """

    rows: DataFrame
    orders: int
    largest: int


def build_product_sets(orders: DataFrame) -> ProductSets:
    """Materialize each order's product set so that multi-pass counting parses baskets only once."""
    sets, metrics = materialize_with_metrics(
        with_product_set(orders).select("products"),
        "product-sets",
        orders="count_if(array_size(products) > 0)",
        largest="coalesce(max(array_size(products)), 0)",
    )
    return ProductSets(sets.filter("array_size(products) > 0"), **metrics)


def count_co_occurrences(
    sets: DataFrame, largest: int, min_orders: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return every product pair that occurs in at least ``min_orders`` sets, with its counts.

    The columns are ``product_a`` < ``product_b``, ``orders_both``, ``orders_a`` and ``orders_b``.
    Counts are exact for sets of any size. Pairs are pre-aggregated before the shuffle, sets above
    the small-set limit are deduplicated and weighted before pairing, and sets larger than ``tile``
    only contribute pairs that could reach ``min_orders``.
    """
    max_small_size = min(MAX_SMALL_SET_SIZE, tile)
    num_partitions = estimate_fanout_partitions(sets)
    small_sets = sets.filter(f"array_size(products) <= {max_small_size}").selectExpr(
        "products", "1L AS copies"
    )
    deduplicated_sets = (
        sets.filter(f"array_size(products) > {max_small_size}")
        .groupBy("products")
        .agg(F.expr("count(*) AS copies"))
    )

    def count_frequent_pairs() -> DataFrame:
        medium_sets = deduplicated_sets.filter(
            f"array_size(products) <= {tile}"
        ).repartition(num_partitions, "products")
        pairs = _explode_pairs(
            small_sets.union(medium_sets) if largest > max_small_size else small_sets
        )
        if largest > tile:
            large_sets = deduplicated_sets.filter(f"array_size(products) > {tile}")
            pairs = _add_large_set_counts(pairs, large_sets, min_orders, tile)
        return materialize(
            _sum_pair_counts(pairs).filter(f"copies >= {min_orders}"), "product-pairs"
        )

    def count_orders_per_product() -> DataFrame:
        products = sets.selectExpr("explode(products) AS product")
        return materialize(products.groupBy("product").count(), "product-orders")

    pairs, order_counts = run_concurrently(
        sets.sparkSession, count_frequent_pairs, count_orders_per_product
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            order_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    return pairs.selectExpr(
        "product_a", "product_b", "copies AS orders_both", "orders_a", "orders_b"
    )


def _explode_pairs(sets: DataFrame) -> DataFrame:
    exploded = sets.selectExpr("*", "posexplode(products) AS (place, product_a)")
    suffix_sql = "slice(products, place + 2, size(products))"
    return exploded.selectExpr(
        "product_a", f"explode({suffix_sql}) AS product_b", "copies"
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_a", "product_b").agg(F.expr("sum(copies) AS copies"))


def _add_large_set_counts(
    pairs: DataFrame, large_sets: DataFrame, min_orders: int, tile: int
) -> DataFrame:
    """Add the large sets' contribution to frequent pair counts without enumerating all their pairs.

    Each product is deferred from its ``min_orders`` - 1 largest sets, so a one-off order for the
    whole catalogue generates no pairs. A frequent pair occurs in more sets than that, so it is
    still generated from the smallest one. Candidates are then joined to the deferred memberships
    to complete their counts.
    """
    sets_with_ids = large_sets.selectExpr(
        "*", "monotonically_increasing_id() AS set_id"
    )
    members = materialize(
        sets_with_ids.selectExpr(
            "set_id", "copies", "size(products) AS size", "explode(products) AS product"
        ),
        "large-sets",
    )
    size_desc_window = Window.partitionBy("product").orderBy(F.desc("size"), "set_id")
    deferred_members = materialize(
        members.withColumn("place", F.row_number().over(size_desc_window))
        .filter(f"place < {min_orders}")
        .withColumn("orders_so_far", F.sum("copies").over(size_desc_window))
        .filter(f"orders_so_far < {min_orders}")
        .select("set_id", "product"),
        "held-back",
    )
    active_members = members.join(deferred_members, ["set_id", "product"], "left_anti")
    candidates = materialize(
        _sum_pair_counts(
            pairs.unionByName(_generate_tiled_pairs(active_members, tile))
        ),
        "seen-pairs",
    )

    def get_deferred_counts(
        deferred_col: str, other_col: str, other_members: DataFrame
    ) -> DataFrame:
        deferred_sets = skew_join(
            candidates.drop("copies"),
            deferred_members.toDF("set_id", deferred_col),
            [deferred_col],
            "inner",
        )
        other_members = other_members.selectExpr(
            "set_id", f"product AS {other_col}", "copies"
        )
        return skew_join(
            deferred_sets, other_members, ["set_id", other_col], "inner"
        ).drop("set_id")

    # The second join excludes sets in which both products are deferred, to avoid double counting.
    deferred_a_counts = get_deferred_counts("product_a", "product_b", members)
    deferred_b_only_counts = get_deferred_counts(
        "product_b", "product_a", active_members
    )
    return union_all([candidates, deferred_a_counts, deferred_b_only_counts])


def _generate_tiled_pairs(members: DataFrame, tile: int) -> DataFrame:
    """Generate each set's pairs from hash buckets, spreading bucket pairs (tiles) across tasks."""
    buckets = (
        members.selectExpr("*", f"ceil(size / {tile}) AS strips")
        .groupBy(
            "set_id",
            "copies",
            "strips",
            F.expr("pmod(xxhash64(product), strips) AS strip"),
        )
        .agg(F.expr("collect_list(product) AS products"))
    )
    other_buckets = buckets.selectExpr(
        "set_id", "strip AS other_strip", "products AS others"
    )
    return (
        buckets.selectExpr("*", "explode(sequence(strip, strips - 1)) AS other_strip")
        .join(other_buckets, ["set_id", "other_strip"])
        .repartition(
            estimate_fanout_partitions(members), "set_id", "strip", "other_strip"
        )
        .selectExpr("*", "explode(products) AS a")
        .selectExpr("*", "explode(others) AS b")
        .filter("strip != other_strip OR a < b")
        .selectExpr("least(a, b) AS product_a", "greatest(a, b) AS product_b", "copies")
    )


def compute_association_rules(sets: ProductSets, min_orders: int = 3) -> DataFrame:
    """Return ``count_co_occurrences`` with each pair's lift and confidence in both directions."""
    return count_co_occurrences(sets.rows, sets.largest, min_orders).selectExpr(
        "*",
        "orders_both / orders_a AS confidence_a_to_b",
        "orders_both / orders_b AS confidence_b_to_a",
        f"double(orders_both) * {sets.orders} / (double(orders_a) * orders_b) AS lift",
    )


def mine_frequent_itemsets(
    sets: ProductSets, min_orders: int = 10, support_denominator: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more products using FP-growth.

    An itemset needs at least ``min_orders`` orders and a support of 1 / ``support_denominator``.
    The relative threshold bounds the number of frequent products regardless of catalogue size.
    """
    min_count = max(min_orders, math.ceil(sets.orders / support_denominator))
    if min_count > sets.orders:
        itemsets = create_empty_df(
            sets.rows.sparkSession, "items array<bigint>, freq bigint"
        )
    else:
        # Subtract 0.5 because FP-growth rounds its support threshold up to a whole order count.
        fp_growth = FPGrowth(
            itemsCol="products", minSupport=(min_count - 0.5) / sets.orders
        )
        itemsets = (
            fp_growth.setNumPartitions(estimate_fanout_partitions(sets.rows))
            .fit(sets.rows)
            .freqItemsets
        )
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(cast(sort_array(items) AS array<string>), ',') AS itemset",
        "bigint(size(items)) AS size",
        "freq AS orders",
        f"try_divide(freq, {sets.orders}) AS support",
    )
