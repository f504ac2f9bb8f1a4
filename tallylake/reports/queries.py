"""Entry points that run the reports on the current exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.money import cast_decimals_to_double
from tallylake.operators.sales import aggregate_by_day
from tallylake.reports import customers, periods, products
from tallylake.sources import tables


def _load_items_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.items(spark, data_dir), tables.catalogue(spark, data_dir)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a drill-down table of sales by day, month, year and overall."""
    return cast_decimals_to_double(
        periods.rollup_by_period(tables.sales(spark, data_dir))
    )


def sales_by_employee_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by employee and shipper, with subtotals for each."""
    return cast_decimals_to_double(
        periods.cube_by_employee_and_shipper(tables.sales(spark, data_dir))
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales for charts, with moving averages and a year-to-date total."""
    return cast_decimals_to_double(
        periods.compute_daily_trend(aggregate_by_day(tables.sales(spark, data_dir)))
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, distinct product count and purchase frequency."""
    return cast_decimals_to_double(
        customers.summarize_customers(tables.sales(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return cast_decimals_to_double(
        customers.compute_cohort_retention(tables.sales(spark, data_dir))
    )


def sales_by_category_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales by category and supplier, with each supplier's share of its category."""
    inputs = _load_items_and_catalogue(spark, data_dir)
    return cast_decimals_to_double(products.aggregate_by_category_and_supplier(*inputs))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by revenue."""
    return cast_decimals_to_double(
        products.get_monthly_top_products(*_load_items_and_catalogue(spark, data_dir))
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly revenue with month-over-month and year-over-year growth."""
    return cast_decimals_to_double(
        products.compute_monthly_growth(*_load_items_and_catalogue(spark, data_dir))
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returned units, refunds and return rate per product."""
    return cast_decimals_to_double(
        products.summarize_returns(*_load_items_and_catalogue(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return cast_decimals_to_double(
        products.assign_abc_classes(*_load_items_and_catalogue(spark, data_dir))
    )
