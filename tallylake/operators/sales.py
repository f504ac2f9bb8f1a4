"""Aggregations for the five sales tables, with exact decimal revenue.

Each aggregation takes rows with ``revenue`` and ``quantity``: the output of ``lines_to_sales`` or
``compute_item_sales``. Partial aggregation runs before the shuffle, so a peak day or a hot product
shuffles only one row per task.
"""

from pyspark.sql import DataFrame

from tallylake.functions.dates import day_of, year_and_month_of, year_of
from tallylake.functions.money import sales_aggregates


def lines_to_sales(lines: DataFrame) -> DataFrame:
    """Rename the order line measures to the column names used by the sales tables."""
    return lines.withColumnsRenamed({"Revenue": "revenue", "Quantity": "quantity"})


def aggregate_by_order(sales: DataFrame) -> DataFrame:
    """Return ``OrderID``, ``order_date``, ``Revenue`` and ``Quantity`` per order that has lines."""
    totals = sales.groupBy("OrderID", day_of()).agg(*sales_aggregates())
    return totals.toDF("OrderID", "order_date", "Revenue", "Quantity")


def aggregate_by_day(sales: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by ``date``, for days with order lines."""
    return sales.groupBy(day_of()).agg(*sales_aggregates())


def aggregate_by_month(sales: DataFrame, date_column: str = "OrderDate") -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by ``year`` and ``month``, for months with order lines."""
    return sales.groupBy(*year_and_month_of(date_column)).agg(*sales_aggregates())


def aggregate_by_year(sales: DataFrame, date_column: str = "OrderDate") -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by ``year``, for years with order lines."""
    return sales.groupBy(year_of(date_column)).agg(*sales_aggregates())


def aggregate_by_product(sales: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``quantity`` by ``ProductID`` and ``ProductName`` ('' if unknown)."""
    filled = sales.fillna({"ProductName": ""})
    return filled.groupBy("ProductID", "ProductName").agg(*sales_aggregates())
