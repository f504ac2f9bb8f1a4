"""Distinct buyers, order value quantiles and frequent products from Spark's mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of, year_and_month_of
from tallylake.operators.baskets import item_count, parse_baskets

# 2**14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of intermediate groups in the two-stage merge of frequency sketches.
MERGE_GROUPS = 256


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a buyer HLL ``sketch`` and an exact count of ``items`` with a known buyer per day."""
    sketch = F.hll_sketch_agg(
        F.expr("nvl2(items, CustomerID, NULL)"), BUYER_SKETCH_BITS
    )
    return (
        parse_baskets(orders.filter("CustomerID IS NOT NULL"))
        .select(day_of(), "CustomerID", item_count().alias("items"))
        .groupBy("date")
        .agg(F.expr("sum(items) AS items"), sketch.alias("sketch"))
        .filter("items > 0")
    )


def calendar_periods() -> Column:
    """Return an array of period labels for ``date``: its day, month, year and ``all``."""
    return F.expr(
        "array(string(date), left(string(date), 7), left(string(date), 4), 'all')"
    )


def estimate_buyers_per_period(sketches: DataFrame, periods: Column) -> DataFrame:
    """Estimate distinct buyers per period by merging the output of ``build_daily_buyer_sketches``.

    ``periods`` is an array column containing each day's period labels.
    """
    estimated_buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.expr("sum(items) AS items"), estimated_buyers.alias("buyers"))
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of ``Revenue`` per ``order_date`` month."""
    quantiles_sql = f"percentile_approx(double(Revenue), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        orders.groupBy(*year_and_month_of("order_date"))
        .agg(F.expr("count(*) AS orders"), F.expr(f"{quantiles_sql} AS q"))
        .selectExpr(
            "year", "month", "orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_products(
    items: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Find all products with at least ``min_share`` of items, none below ``min_share - max_error``.

    Each task keeps a fixed number of counters (Misra-Gries), which avoids a shuffle by product.
    The count error is at most 3.5 / num_counters of all items, which is kept below half of
    ``max_error``. The cutoff is the midpoint between the two bounds.
    """
    num_counters = math.ceil(8 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        items.filter("ProductID IS NOT NULL")
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr("count(*) AS items"),
            F.expr(f"approx_top_k_accumulate(ProductID, {num_counters}) AS sketch"),
        )
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(items) AS items"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    return (
        merged_sketch.selectExpr(
            "items", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= F.col("items") * (min_share - max_error / 2))
        .selectExpr("item AS ProductID", "count AS estimated_items")
    )
