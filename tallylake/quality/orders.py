"""Data quality checks for orders: invalid baskets, row counts by stage, duplicates and lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of, year_and_month_of
from tallylake.functions.money import compute_revenue
from tallylake.operators.baskets import (
    MALFORMED,
    basket_items,
    explode_baskets,
    parse_baskets,
)
from tallylake.operators.frames import union_all
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.lines import build_price_list
from tallylake.operators.running import (
    MAX,
    with_row_numbers_in_file_order,
    with_running_aggregates_per_file,
)
from tallylake.schemas import ORDER_CONTENT_COLUMNS
from tallylake.sources.tables import with_order_dates
from tallylake.storage import materialize


def count_basket_states(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``orders`` by basket ``state``, with the lowest ``OrderID`` as an example of each."""
    return (
        parse_baskets(orders)
        .groupBy(*by, "state")
        .agg(F.expr("count(*) AS orders"), F.expr("min(OrderID) AS first_order_id"))
    )


def count_rows_by_stage(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each ``stage`` between the exports and the order lines.

    Baskets are parsed once and aggregated by product, so lines are counted without being built.
    """
    exploded_df = explode_baskets(parse_baskets(orders))
    product_counts = exploded_df.groupBy("ProductID").agg(
        F.expr("count_if(position = 0) AS with_items"),
        F.expr("count_if(position IS NULL) AS without_items"),
        F.expr(f"count_if(state = '{MALFORMED}') AS malformed"),
        F.expr("count(position) AS items"),
    )
    stages = {
        "orders": "with_items + without_items",
        "malformed_baskets": "malformed",
        "orders_without_items": "without_items",
        "items": "items",
        "unmatched_items": "if(listings IS NULL, items, 0)",
        "order_lines": "items * coalesce(listings, 1)",
    }
    totals = product_counts.join(
        build_price_list(catalogue), "ProductID", "left"
    ).selectExpr(
        *(
            f"coalesce(sum({count_sql}), 0) AS {stage}"
            for stage, count_sql in stages.items()
        )
    )
    return union_all(
        [
            totals.unpivot([], list(stages), "stage", "row_count"),
            catalogue.selectExpr("'products' AS stage", "count(*) AS row_count"),
        ]
    )


def find_duplicate_orders(export_df: DataFrame) -> DataFrame:
    """Return exported rows that exactly duplicate an earlier row, and so are double-counted.

    Each has its own ``OrderID``, plus its duplicate group's ``first_order_id`` and ``copies`` count.
    """
    # Use a struct join key for null-safe equality, since null fields must match each other.
    keyed_df = export_df.select(
        "file_name", "line_no", F.struct(*ORDER_CONTENT_COLUMNS).alias("content")
    )
    numbered_df = materialize(
        with_row_numbers_in_file_order(keyed_df), "numbered-orders"
    )
    duplicate_groups = (
        numbered_df.groupBy("content")
        .agg(F.expr("min(OrderID) AS first_order_id"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    duplicates_df = skew_join(
        numbered_df,
        materialize(duplicate_groups, "resent-orders"),
        ["content"],
        "inner",
    )
    return duplicates_df.filter("OrderID > first_order_id").select(
        "OrderID",
        "file_name",
        "line_no",
        "content.CustomerID",
        "first_order_id",
        "copies",
    )


def compute_revenue_overstatement(
    export_df: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return how much of each month's reported revenue comes from double counting.

    ``clean_revenue`` deduplicates orders and catalogue IDs, using each ID's highest price.
    Duplicate orders are grouped first, so their basket is parsed only once.
    """
    distinct_orders = export_df.groupBy(*ORDER_CONTENT_COLUMNS).agg(
        F.expr("count(*) AS copies")
    )
    prices = catalogue.groupBy("ProductID").agg(
        F.expr("sum(Price) AS all_prices"), F.expr("max(Price) AS highest_price")
    )
    return (
        basket_items(with_order_dates(distinct_orders))
        .groupBy(*year_and_month_of(), "ProductID")
        .agg(
            F.expr("sum(Quantity) AS Quantity"),
            F.expr("sum(Quantity * copies) AS all_copies"),
        )
        .join(prices, "ProductID", "left")
        .groupBy("year", "month")
        .agg(
            F.sum(compute_revenue("all_copies", "all_prices")).alias(
                "reported_revenue"
            ),
            F.sum(compute_revenue("Quantity", "all_prices")).alias(
                "of_distinct_orders"
            ),
            F.sum(compute_revenue("Quantity", "highest_price")).alias("clean_revenue"),
        )
        .selectExpr(
            "year",
            "month",
            "reported_revenue",
            "reported_revenue - of_distinct_orders AS from_resent_orders",
            "of_distinct_orders - clean_revenue AS from_repeated_ids",
            "clean_revenue",
        )
    )


def compute_lateness_distribution(orders: DataFrame) -> DataFrame:
    """Count orders by ``days_late``, relative to the running maximum order date in their file.

    ``cumulative_share`` shows the lookback window a refresh needs to cover a given share of orders.
    """
    order_dates = orders.select("file_name", "line_no", day_of())
    running_max_df = with_running_aggregates_per_file(
        order_dates, {"newest": "date"}, MAX
    ).filter("date IS NOT NULL")
    histogram = running_max_df.groupBy(
        F.expr("bigint(datediff(newest, date)) AS days_late")
    ).agg(F.expr("count(*) AS orders"))
    # An unpartitioned window is safe here: the histogram has at most one row per calendar day.
    cumulative_share = F.sum("orders").over(Window.orderBy("days_late")) / F.expr(
        "sum(orders) OVER ()"
    )
    return histogram.withColumn("cumulative_share", cumulative_share)
