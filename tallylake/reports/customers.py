"""Customer reports, built on the output of ``compute_item_sales``.

The data can be heavily skewed: one customer may place a third of all orders. Sales are therefore
pre-aggregated by day, month or product before being grouped by customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of, month_number_of
from tallylake.functions.money import sales_aggregates
from tallylake.operators.baskets import order_count
from tallylake.operators.sizing import estimate_partitions_by_size


def _repartition_by_order(sales: DataFrame) -> DataFrame:
    """Add ``date`` and repartition ``sales`` by order, with a partition count based on input size.

    Per-customer aggregates are nearly as numerous as items, so a task cannot hold the aggregation
    state of a whole input split.
    """
    order_key_columns = [
        name for name in ("OrderID", "line_no") if name in sales.columns
    ][:1]
    sales_with_date = sales.select("*", day_of())
    return sales_with_date.repartition(
        estimate_partitions_by_size(sales), "CustomerID", "date", *order_key_columns
    )


def summarize_customers(sales: DataFrame) -> DataFrame:
    """Summarize orders, distinct products, spend and median days between order dates by customer."""
    # Grouping sets aggregate by (customer, date) and (customer, product) in a single pass.
    subtotals = (
        _repartition_by_order(sales)
        .groupingSets(
            [["CustomerID", "date"], ["CustomerID", "ProductID"]],
            "CustomerID",
            "date",
            "ProductID",
        )
        .agg(order_count(), *sales_aggregates())
    )
    daily_filter = "FILTER (WHERE date IS NOT NULL)"
    customers = subtotals.groupBy("CustomerID").agg(
        F.expr(f"sum(orders) {daily_filter} AS orders"),
        F.expr("count(ProductID) AS products"),
        F.expr(f"sum(revenue) {daily_filter} AS revenue"),
        F.expr(f"sum(quantity) {daily_filter} AS quantity"),
        F.expr("sort_array(collect_list(date)) AS dates"),
    )
    next_dates_expr = "slice(dates, 2, size(dates))"
    gaps_expr = (
        f"sort_array(transform({next_dates_expr}, (day, i) -> datediff(day, dates[i])))"
    )
    median_expr = "double(get(gaps, int((size(gaps) - 1) / 2)) + get(gaps, int(size(gaps) / 2))) / 2"
    return customers.withColumn("gaps", F.expr(gaps_expr)).selectExpr(
        "* EXCEPT (dates, gaps)",
        "array_min(dates) AS first_order",
        "array_max(dates) AS last_order",
        f"{median_expr} AS median_gap_days",
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    active_months = (
        sales.filter("CustomerID IS NOT NULL")
        .groupBy("CustomerID", month_number_of())
        .agg(F.expr("sum(revenue) AS revenue"))
        .withColumn(
            "joined", F.min("month_number").over(Window.partitionBy("CustomerID"))
        )
    )
    cohort_activity = active_months.groupBy(
        "joined", F.expr("month_number - joined AS months_since")
    ).agg(F.expr("count(*) AS customers"), F.expr("sum(revenue) AS revenue"))
    # Every member orders in the cohort's first month, so the maximum count is the cohort size.
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("joined"))
    )
    return with_cohort_size.selectExpr(
        "make_date(joined div 12, joined % 12 + 1, 1) AS cohort",
        "months_since",
        "customers",
        "cohort_size",
        "customers / cohort_size AS retention",
        "revenue",
    )
