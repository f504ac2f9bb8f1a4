"""Rollup, cube and daily trend reports, built on the output of ``compute_item_sales``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of, year_and_month_of
from tallylake.functions.money import safe_divide, sales_aggregates
from tallylake.operators.baskets import order_count
from tallylake.operators.frames import union_all
from tallylake.operators.sizing import estimate_partitions_by_size


def _with_zero_row(totals: DataFrame) -> DataFrame:
    """Add a row of zeros, so that there is a grand total even without sales.

    Groups containing only this row have zero orders, which lets callers filter them out.
    """
    zero_row = totals.sparkSession.sql(
        "SELECT 0L AS orders, 0 AS revenue, 0L AS quantity"
    )
    return union_all([totals, zero_row])


def _with_first_visit_flags(visits: DataFrame) -> DataFrame:
    """Flag each non-null customer's first order date overall, per month and per year."""
    over_clause = "OVER (PARTITION BY CustomerID ORDER BY date)"
    is_first_visit = f"row_number() {over_clause} = 1"
    conditions = {"first_ever": is_first_visit}
    for period in ("month", "year"):
        is_same_period = (
            f"trunc(date, '{period}') <=> trunc(lag(date) {over_clause}, '{period}')"
        )
        conditions[f"first_in_{period}"] = f"{is_first_visit} OR NOT {is_same_period}"
    flags = {
        name: F.expr(f"CustomerID IS NOT NULL AND ({condition})")
        for name, condition in conditions.items()
    }
    return visits.withColumns(flags)


def rollup_by_period(sales: DataFrame) -> DataFrame:
    """Roll up sales, orders and distinct customers by ``level``: day, month, year and total.

    Items are pre-aggregated to one row per customer and day. Each customer is counted on their
    first day in a period, so no task has to hold the period's set of distinct customers.
    """
    visits = sales.groupBy(day_of(), "CustomerID").agg(
        order_count(), *sales_aggregates()
    )
    visits = _with_first_visit_flags(
        visits.repartition(estimate_partitions_by_size(sales), "CustomerID")
    )
    customer_count_expr = """decode(grouping_id(), 0, count(CustomerID), 1, count_if(first_in_month),
        3, count_if(first_in_year), count_if(first_ever))"""
    return (
        _with_zero_row(visits)
        .select("*", *year_and_month_of("date"), F.expr("bigint(day(date)) AS day"))
        .rollup("year", "month", "day")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'day', 1, 'month', 3, 'year', 'total') AS level"
            ),
            *sales_aggregates(),
            F.expr("sum(orders) AS orders"),
            F.expr(f"{customer_count_expr} AS customers"),
        )
        .filter("orders > 0 OR level = 'total'")
        .select(
            "level",
            "year",
            "month",
            "day",
            "revenue",
            "quantity",
            "orders",
            "customers",
        )
    )


def cube_by_employee_and_shipper(sales: DataFrame) -> DataFrame:
    """Cube sales by employee and shipper. ``level`` distinguishes null ids from subtotals."""
    pair_totals = sales.groupBy("EmployeeID", "ShipperID").agg(
        order_count(), *sales_aggregates()
    )
    level_expr = "decode(grouping_id(), 0, 'pair', 1, 'employee', 2, 'shipper', 'total') AS level"
    return (
        _with_zero_row(pair_totals)
        .cube("EmployeeID", "ShipperID")
        .agg(F.expr(level_expr), F.expr("sum(orders) AS orders"), *sales_aggregates())
        .filter("orders > 0 OR level = 'total'")
        .select("level", "EmployeeID", "ShipperID", "orders", "revenue", "quantity")
    )


def fill_missing_dates(daily_sales: DataFrame) -> DataFrame:
    """Zero-fill missing dates between the first and last date of ``daily_sales``."""
    # A daily series has at most one row per date, so its windows need no partitioning.
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), F.col("date")
    )
    all_dates = daily_sales.withColumn("until", fill_end_date).selectExpr(
        "*", "explode(sequence(date, until)) AS day"
    )
    return all_dates.selectExpr(
        "day AS date",
        "if(day = date, revenue, 0) AS revenue",
        "if(day = date, quantity, 0) AS quantity",
    )


def compute_daily_trend(daily_sales: DataFrame) -> DataFrame:
    """Fill missing dates, then add 7- and 28-day moving averages and a YTD total of revenue."""

    def compute_moving_average(days: int):
        trailing_window = Window.orderBy("date").rowsBetween(1 - days, 0)
        return safe_divide(
            F.sum("revenue").over(trailing_window), F.count("*").over(trailing_window)
        )

    return fill_missing_dates(daily_sales).withColumns(
        {
            "mean_7_days": compute_moving_average(7),
            "mean_28_days": compute_moving_average(28),
            "year_to_date": F.expr(
                "sum(revenue) OVER (PARTITION BY year(date) ORDER BY date)"
            ),
        }
    )
