"""Approximate queries over the current exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.estimates import sampling, sketches
from tallylake.plans.queries import sales_per_order
from tallylake.sinks.files import replace_table
from tallylake.sources import tables
from tallylake.storage import materialize, read_table, create_scratch_dir


def approx_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month, year and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_buyer_sketches(tables.orders(spark, data_dir))
    path = f"{create_scratch_dir(spark, 'sketches')}/daily_buyers"
    replace_table(daily_sketches, path)
    return sketches.estimate_buyers_per_period(
        read_table(spark, path), sketches.calendar_periods()
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    # File name and line number identify an order just as its ID does, without an extra shuffle.
    orders = (
        tables.sales(spark, data_dir)
        .groupBy("file_name", "line_no", F.expr("date(OrderDate) AS order_date"))
        .agg(F.expr("sum(revenue) AS Revenue"))
    )
    return sketches.estimate_order_value_quantiles(orders)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.2% of all items, with approximate counts."""
    return sketches.find_frequent_products(tables.items(spark, data_dir))


def sample_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 5% sample of each month's orders."""
    return sampling.sample_by_month(
        materialize(sales_per_order(spark, data_dir), "order-totals")
    )
