"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_number_of
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.sizing import estimate_block_bits
from tallylake.storage import materialize


def sample_by_month(
    orders: DataFrame, rate_denominator: int = 20, seed: int = 42
) -> DataFrame:
    """Sample exactly ceil(n / ``rate_denominator``) of each month's n orders.

    Each sampled row has a ``weight`` of n / sample size. The orders with the lowest seeded hash of
    ``OrderID`` are selected, so the sample is independent of partitioning and row order. A
    histogram of the hashes identifies the buckets that contain sampled orders. Only those buckets
    are shuffled, and each is sorted independently. ``orders`` is scanned twice.
    """
    order_hash = F.xxhash64(F.lit(seed), "OrderID")
    hashed_orders = orders.select(
        "*",
        month_number_of("order_date"),
        order_hash.alias("ticket"),
        F.shiftright(order_hash, 64 - estimate_block_bits(orders)).alias("range"),
    )
    month_window = Window.partitionBy("month_number")
    bucket_counts = (
        hashed_orders.groupBy("month_number", "range")
        .count()
        .withColumn(
            "lower_tickets",
            F.sum("count").over(month_window.orderBy("range")) - F.col("count"),
        )
        .withColumn("orders", F.sum("count").over(month_window))
        .withColumn(
            "drawn", F.expr(f"(orders + {rate_denominator - 1}) div {rate_denominator}")
        )
    )
    selected_buckets = materialize(
        bucket_counts.filter("lower_tickets < drawn"), "winning-ranges"
    )
    bucket_window = Window.partitionBy("month_number", "range").orderBy(
        "ticket", "OrderID"
    )
    return (
        skew_join(hashed_orders, selected_buckets, ["month_number", "range"], "inner")
        .withColumn(
            "place", F.col("lower_tickets") + F.row_number().over(bucket_window)
        )
        .filter("place <= drawn")
        .select(*orders.columns, F.expr("orders / drawn AS weight"))
    )
