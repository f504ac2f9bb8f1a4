"""Convert relational order tables (``orders``, ``lineitem``, ``part``) into the job's inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.schemas import PRICE_TYPE
from tallylake.storage import materialize

ITEMS_PER_BASKET = 10_000


def read_line_items(spark: SparkSession, path: str) -> DataFrame:
    """Read line items and add a surrogate ``line_key`` that distinguishes even duplicate rows."""
    line_key = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return spark.read.parquet(path).withColumn("line_key", line_key)


def pack_orders(
    orders: DataFrame, line_items: DataFrame, items_per_basket: int = ITEMS_PER_BASKET
) -> DataFrame:
    """Aggregate line items into a JSON basket for each row of ``orders`` with a non-null date.

    Quantities are truncated toward zero; null or non-finite values become 0. Every order has a row
    with ``sheet`` 0. Orders with more than ``items_per_basket`` items are split into chunks,
    numbered by ``sheet``, so that no single value exceeds a task's memory. ``basket_items`` treats
    all chunks as one order.
    """
    items = line_items.selectExpr(
        "l_orderkey AS OrderID",
        "line_key",
        "l_partkey AS ProductID",
        "coalesce(try_cast(l_quantity AS bigint), 0) AS Quantity",
    )
    order_headers = orders.filter("o_orderdate IS NOT NULL").selectExpr(
        "o_orderkey AS OrderID",
        "o_custkey AS CustomerID",
        "cast(NULL AS bigint) AS EmployeeID",
        "cast(o_orderdate AS timestamp_ntz) AS OrderDate",
        "cast(NULL AS bigint) AS ShipperID",
    )
    chunk_counts = items.groupBy("OrderID").agg(
        F.expr(f"ceil(count(*) / {items_per_basket}) AS sheets"),
        F.expr("min(line_key) AS first"),
    )
    oversized_orders = materialize(
        chunk_counts.filter("sheets > 1"), "oversized-orders"
    )

    def assign_chunks(df: DataFrame, chunk_sql: str) -> DataFrame:
        joined = skew_join(df, oversized_orders, ["OrderID"]).fillna(
            {"sheets": 1, "first": 0}
        )
        return joined.withColumn("sheet", F.expr(chunk_sql)).drop("sheets", "first")

    # Repartition first: map-side aggregation with collect_list would not reduce the shuffle size.
    baskets = (
        assign_chunks(items, "pmod(line_key ^ first, sheets)")
        .repartition("OrderID", "sheet")
        .groupBy("OrderID", "sheet")
        .agg(
            F.expr(
                "to_json(sort_array(collect_list(struct(ProductID, Quantity)))) AS products"
            )
        )
    )
    return (
        assign_chunks(order_headers, "explode(sequence(0, sheets - 1))")
        .join(baskets.hint("merge"), ["OrderID", "sheet"], "left")
        .fillna({"products": "[]"})
    )


def parts_to_catalogue(parts: DataFrame) -> DataFrame:
    """Convert the ``part`` table to the catalogue schema. Non-finite prices become null."""
    return parts.selectExpr(
        "p_partkey AS ProductID",
        "p_name AS ProductName",
        f"try_cast(p_retailprice AS {PRICE_TYPE}) AS Price",
    )
