"""Item-to-item product recommendations based on co-occurrence in orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.affinity.itemsets import count_co_occurrences
from tallylake.operators.baskets import with_product_set
from tallylake.operators.hot_keys import repartition_with_salt, sample_keys, skew_join
from tallylake.operators.running import with_global_running_sums
from tallylake.operators.sizing import can_broadcast, estimate_partitions_by_rows
from tallylake.session import run_concurrently
from tallylake.storage import materialize, materialize_with_metrics

# Minimum support count and confidence for an association rule between two products.
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE = 0.02
# Pseudo-count added to a product's order count, to discount confidences based on few orders.
PRIOR_ORDERS = 5
_RANKS_PER_ROW = 10_000


def _build_item_associations(training: DataFrame, max_basket_size: int) -> DataFrame:
    """Build association rules from ``ProductID`` to ``suggested``, with their ``confidence``.

    Each suggested product also gets a rule to itself with a confidence of negative infinity.
    Summing confidences then excludes already purchased products without an extra join.
    """
    directed_rules_sql = f"""inline(array(
        struct(product_a AS ProductID, product_b AS suggested,
               orders_both / (orders_a + {PRIOR_ORDERS}) AS confidence),
        struct(product_b AS ProductID, product_a AS suggested,
               orders_both / (orders_b + {PRIOR_ORDERS}) AS confidence)))"""
    pairs = count_co_occurrences(
        training.select("products"), max_basket_size, MIN_SHARED_ORDERS
    )
    # Multiples of 2**-20 sum exactly, so the ranking does not depend on summation order.
    rules = (
        pairs.selectExpr(directed_rules_sql)
        .filter(f"confidence >= {MIN_CONFIDENCE}")
        .withColumn("confidence", F.ceil(F.col("confidence") * 2**20) / 2**20)
    )
    exclusions = rules.selectExpr(
        "suggested AS ProductID", "suggested", "double('-inf') AS confidence"
    )
    return materialize(rules.unionByName(exclusions.distinct()), "suggestions")


def _rank_top_products(
    scores: DataFrame, top_k: int, *partition_cols: str
) -> DataFrame:
    """Sum scores by customer and product, and keep each customer's ``top_k`` positive totals.

    ``partition_cols`` split a customer's products into partitions that are ranked independently.
    """
    rank_window = Window.partitionBy("CustomerID", *partition_cols).orderBy(
        F.desc("score"), "ProductID"
    )
    return (
        scores.groupBy("CustomerID", *partition_cols, "ProductID")
        .agg(F.expr("sum(score) AS score"))
        .filter("score > 0")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(f"rank <= {top_k}")
    )


def _count_join_rows(purchases: DataFrame, associations: DataFrame) -> int:
    """Compute the row count of the inner join on ``ProductID`` from per-key counts."""
    buyer_counts, rule_counts = (
        df.groupBy("ProductID").count() for df in (purchases, associations)
    )
    joined_counts = buyer_counts.join(
        rule_counts.withColumnRenamed("count", "rules"), "ProductID"
    )
    return joined_counts.selectExpr("coalesce(sum(count * rules), 0)").first()[0]


def _rank_top_candidates(
    purchases: DataFrame, associations: DataFrame, top_k: int
) -> DataFrame:
    def score_candidates(df: DataFrame) -> DataFrame:
        return skew_join(df, associations, ["ProductID"], "inner").selectExpr(
            "CustomerID", "suggested AS ProductID", "orders * confidence AS score"
        )

    # Spark would size the partitions by the join's input rather than its much larger output.
    num_partitions = estimate_partitions_by_rows(
        purchases, _count_join_rows(purchases, associations)
    )
    if can_broadcast(associations):
        # After the semi join no customer has more rows than the broadcast table, so one shuffle
        # by customer, before the fan-out, serves both the aggregation and the ranking.
        matched_purchases = skew_join(
            purchases, associations, ["ProductID"], "left_semi"
        )
        top_candidates = _rank_top_products(
            score_candidates(
                matched_purchases.repartition(num_partitions, "CustomerID")
            ),
            top_k,
        )
    else:
        salted = repartition_with_salt(
            score_candidates(purchases),
            ["CustomerID"],
            ["ProductID"],
            num_partitions,
            sample_keys(purchases),
        )
        top_candidates = _rank_top_products(
            _rank_top_products(salted, top_k, "_salt"), top_k
        )
    return materialize(top_candidates, "best-suggestions")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank all products by their number of buyers."""
    buyer_counts = purchases.groupBy("ProductID").count()
    popularity = with_global_running_sums(
        buyer_counts, {"rank": "1"}, [F.desc("count"), "ProductID"]
    )
    return materialize(popularity.select("rank", "ProductID"), "chart")


def _score_popularity_fallback(
    purchases: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Score enough of the most popular products to give each customer ``top_k`` unpurchased ones.

    That takes ``top_k`` more products than the customer has ordered, so the result is comparable
    in size to ``purchases``. Fallback scores are lower than any association-based score.
    """
    ranks_sql = (
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS rank"
    )
    candidate_ranks = (
        purchases.groupBy("CustomerID")
        .agg(F.expr(f"count(*) + {top_k} AS depth"))
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_ROW})) AS start")
        .selectExpr("CustomerID", ranks_sql)
    )
    popularity_scores = skew_join(
        candidate_ranks, popularity, ["rank"], "inner"
    ).selectExpr("CustomerID", "ProductID", f"{MIN_CONFIDENCE}D / (rank + 1) AS score")
    exclusions = purchases.selectExpr(
        "CustomerID", "ProductID", "double('-inf') AS score"
    )
    return popularity_scores.unionByName(exclusions)


def recommend(orders: DataFrame, top_k: int = 10, holdout_days: int = 90) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, with their ``rank``.

    A product's ``score`` is the expected number of the customer's orders that would contain it,
    based on its co-occurrence with their purchases. Popular products fill any remaining ranks. The
    last ``holdout_days`` are excluded from training so that they can be used for evaluation.
    """
    baskets, metrics = materialize_with_metrics(
        with_product_set(orders).selectExpr(
            "CustomerID", "date(OrderDate) AS date", "products"
        ),
        "product-sets",
        today="max(nvl2(products, date, NULL))",
        largest="coalesce(max(array_size(products)), 0)",
    )
    cutoff = (metrics["today"] or date.max) - timedelta(days=holdout_days)
    training = baskets.filter(F.col("date") <= cutoff).dropna(
        subset=["CustomerID", "products"]
    )
    items = training.selectExpr("CustomerID", "explode(products) AS ProductID")
    purchase_counts = items.groupBy("CustomerID", "ProductID").agg(
        F.expr("count(*) AS orders")
    )

    spark = orders.sparkSession
    purchases, associations = run_concurrently(
        spark,
        lambda: materialize(purchase_counts, "owned"),
        lambda: _build_item_associations(training, metrics["largest"]),
    )
    top_candidates, popularity = run_concurrently(
        spark,
        lambda: _rank_top_candidates(purchases, associations, top_k),
        lambda: _rank_by_popularity(purchases),
    )
    covered_customers = top_candidates.filter(f"rank = {top_k}").select("CustomerID")
    fallback_scores = _score_popularity_fallback(
        skew_join(purchases, covered_customers, ["CustomerID"], "left_anti"),
        popularity,
        top_k,
    )
    ranked = _rank_top_products(
        top_candidates.drop("rank").unionByName(fallback_scores), top_k
    )
    return ranked.selectExpr("CustomerID", "bigint(rank) AS rank", "ProductID", "score")
