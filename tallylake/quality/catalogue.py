"""Data quality checks that compare the catalogue with sold items.

Both sides are aggregated to one row per product before joining, to avoid skew from best sellers or
heavily duplicated catalogue IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import compute_revenue


def _aggregate_sold_items(items: DataFrame) -> DataFrame:
    return items.groupBy("ProductID").agg(
        F.expr("count(*) AS items"),
        F.expr("sum(Quantity) AS quantity"),
        F.expr("date(max(OrderDate)) AS last_sold"),
    )


def find_coverage_gaps(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return products sold without a catalogue price, and catalogue products with no sales.

    ``status`` is ``no_id``, ``unlisted``, ``unpriced`` or ``unsold``. A price of 0 counts as priced.
    """
    price_counts = (
        catalogue.filter("ProductID IS NOT NULL")
        .groupBy("ProductID")
        .agg(F.expr("count(Price) AS prices"))
    )
    status_sql = """
        CASE
            WHEN ProductID IS NULL THEN 'no_id'
            WHEN items IS NULL THEN 'unsold'
            WHEN prices IS NULL THEN 'unlisted'
            WHEN prices = 0 THEN 'unpriced'
        END AS status"""
    return (
        _aggregate_sold_items(items)
        .join(price_counts, "ProductID", "full")
        .selectExpr("ProductID", status_sql, "items", "quantity", "last_sold")
        .filter("status IS NOT NULL")
        .fillna({"items": 0, "quantity": 0})
    )


def compute_duplicate_impact(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the overstated quantity and revenue for each duplicate catalogue ID.

    The baseline counts each item once, at the highest price listed for its ID.
    """
    duplicates_df = (
        catalogue.filter("ProductID IS NOT NULL")
        .withColumn("Price", F.expr("coalesce(Price, 0)"))
        .groupBy("ProductID")
        .agg(
            F.expr("count(*) AS catalogue_rows"),
            F.expr("min(Price) AS min_price"),
            F.expr("max(Price) AS max_price"),
            F.expr("sum(Price) - max(Price) AS extra_price"),
        )
        .filter("catalogue_rows > 1")
    )
    return (
        duplicates_df.join(_aggregate_sold_items(items), "ProductID", "left")
        .fillna({"items": 0, "quantity": 0})
        .select(
            "ProductID",
            "catalogue_rows",
            "min_price",
            "max_price",
            "items",
            F.expr("quantity * (catalogue_rows - 1) AS extra_quantity"),
            compute_revenue("quantity", "extra_price").alias("extra_revenue"),
        )
    )
