"""Run the core queries and stages on a data directory. Jobs write to a new temporary lake."""

import logging
import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import FaultyBaskets, InputMissing
from tallylake.functions.money import cast_decimals_to_double, sales_aggregates
from tallylake.operators import sales
from tallylake.operators.baskets import basket_items
from tallylake.operators.frames import create_empty_df
from tallylake.operators.hot_keys import sample_keys
from tallylake.operators.lines import (
    compute_item_sales,
    get_period_sales,
    build_order_lines,
    sum_quantities_by_product,
    price_product_quantities,
)
from tallylake.operators.running import with_row_numbers_in_file_order
from tallylake.plans import gold, inventory, publish, silver, views
from tallylake.plans.lake import Lake, Outlet
from tallylake.schemas import ITEM_COLUMNS, LINE_COLUMNS
from tallylake.sinks.files import read_csv, replace_csv, replace_table
from tallylake.sources import flat_orders, tables
from tallylake.storage import materialize, read_table, create_scratch_dir

log = logging.getLogger(__name__)

_ORDER_LINES_SCHEMA = (
    "OrderID bigint, OrderDate timestamp_ntz, CustomerID bigint, ProductID bigint, "
    "ProductName string, Quantity bigint, Price double, Revenue double"
)

MONTHLY_ORDER_VALUE_SQL = """
    WITH activity AS (
        SELECT year(OrderDate) AS year, month(OrderDate) AS month,
               count(*) AS lines, count(DISTINCT CustomerID) AS customers
        FROM order_lines
        GROUP BY 1, 2
    ), order_values AS (
        SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS orders,
               double(sum(cast(Revenue AS decimal(38, 4)))) / count(*) AS mean_order_revenue,
               max(Revenue) AS max_order_revenue
        FROM sales_per_order
        GROUP BY 1, 2
    )
    SELECT bigint(year) AS year, bigint(month) AS month, lines, orders, customers,
           mean_order_revenue, max_order_revenue
    FROM activity JOIN order_values USING (year, month)
"""


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch space."""
    return Lake(create_scratch_dir(spark, "lake"))


def create_temp_publish_target(spark: SparkSession) -> Outlet:
    """Create an empty publish target in the shared scratch space, with its own catalog database."""
    return Outlet.in_catalog(
        create_scratch_dir(spark, "outlet"), f"sales_{uuid.uuid4().hex}"
    )


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = build_order_lines(
        tables.numbered_orders(spark, data_dir), tables.catalogue(spark, data_dir)
    )
    return lines.select(*LINE_COLUMNS)


def explode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per basket item. Orders without a date or valid basket only consume an ID."""
    return basket_items(tables.numbered_orders(spark, data_dir)).select(*ITEM_COLUMNS)


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each basket item from the current catalogue. All sales metrics derive from this."""
    return cast_decimals_to_double(_load_order_lines(spark, data_dir))


def sales_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity for each order that has order lines.

    Sales are aggregated by file name and line number. Only those keys are shuffled to assign IDs.
    """
    join_keys = ["file_name", "line_no"]
    grouped = tables.sales(spark, data_dir).groupBy(*join_keys)
    totals = grouped.agg(
        F.expr("date(max(OrderDate)) AS order_date"), *sales_aggregates()
    )
    order_ids = with_row_numbers_in_file_order(
        tables.order_export(spark, data_dir).select(*join_keys)
    )
    return cast_decimals_to_double(
        totals.join(order_ids, join_keys).selectExpr(
            "OrderID", "order_date", "revenue AS Revenue", "quantity AS Quantity"
        )
    )


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity for each day that has order lines."""
    return cast_decimals_to_double(
        sales.aggregate_by_day(tables.sales(spark, data_dir))
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity for each calendar month that has order lines."""
    sales_df = get_period_sales(
        tables.orders(spark, data_dir), tables.catalogue(spark, data_dir), "month"
    )
    return cast_decimals_to_double(sales.aggregate_by_month(sales_df))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity for each calendar year that has order lines."""
    sales_df = get_period_sales(
        tables.orders(spark, data_dir), tables.catalogue(spark, data_dir), "year"
    )
    return cast_decimals_to_double(sales.aggregate_by_year(sales_df))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and quantity for each product sold, including those not in the catalogue."""
    quantities = sum_quantities_by_product(tables.items(spark, data_dir))
    sales_df = price_product_quantities(
        quantities, tables.catalogue(spark, data_dir), by=["ProductName"]
    )
    return cast_decimals_to_double(sales.aggregate_by_product(sales_df))


def sales_from_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert relational order tables to basket orders and a catalogue, and return daily sales."""
    pack = partial(
        flat_orders.pack_orders, spark.read.parquet(f"{data_dir}/orders.parquet")
    )
    line_items = flat_orders.read_line_items(spark, f"{data_dir}/lineitem.parquet")
    catalogue = flat_orders.parts_to_catalogue(
        spark.read.parquet(f"{data_dir}/part.parquet")
    )
    sales_df = compute_item_sales(
        pack(line_items), catalogue, sample=lambda: pack(sample_keys(line_items))
    )
    return cast_decimals_to_double(sales.aggregate_by_day(sales_df))


def build_silver_pinned(
    spark: SparkSession,
    data_dir: str,
    orders_day: date | None = date(2024, 11, 30),
    products_day: date | None = date(2024, 4, 1),
) -> DataFrame:
    """Rebuild Silver from the given snapshots. Returns no rows on missing input or faulty baskets."""
    orders = tables.order_snapshots(spark, data_dir)
    products = tables.product_snapshots(spark, data_dir)
    path = create_temp_lake(spark).silver
    try:
        silver.build_silver(orders, products, path, orders_day, products_day)
    except (InputMissing, FaultyBaskets) as error:
        log.warning("Silver was not built: %s", error)
        return create_empty_df(spark, _ORDER_LINES_SCHEMA)
    return cast_decimals_to_double(read_table(spark, path))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return Silver from the latest snapshot of each input."""
    return build_silver_pinned(spark, data_dir, orders_day=None, products_day=None)


def build_silver_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines by month, overwrite the latest partition, and summarize each partition."""
    lines = _load_order_lines(spark, data_dir)
    path = create_temp_lake(spark).silver
    export_df = tables.order_export(spark, data_dir)
    silver.write_by_month(
        lines, path, sample=lambda: tables.with_order_dates(sample_keys(export_df))
    )
    if latest_month := inventory.get_latest_month(spark, path):
        silver.overwrite_month_partition(lines, path, *latest_month)
    return inventory.month_inventory(spark, path)


def _build_temp_gold(spark: SparkSession, data_dir: str) -> str:
    lake = create_temp_lake(spark)
    replace_table(_load_order_lines(spark, data_dir), lake.silver)
    gold.build_gold(spark, lake.silver, lake.gold)
    return lake.gold


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five Gold tables from a stored Silver table, and return their union."""
    return gold.union_gold_tables(
        gold.read_gold(spark, _build_temp_gold(spark, data_dir))
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold as Parquet, CSV and SQL tables, and return the totals read back from each."""
    outlet = create_temp_publish_target(spark)
    publish.publish_gold(spark, _build_temp_gold(spark, data_dir), outlet)
    return inventory.published_inventory(spark, outlet)


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product sales to CSV and read them back."""
    product_sales = sales_by_product(spark, data_dir)
    path = create_temp_publish_target(spark).csv_path("sales_by_product")
    replace_csv(product_sales, path)
    return read_csv(spark, path, product_sales.schema)


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five Gold tables to the SQL sink, read them back and return their union."""
    outlet = create_temp_publish_target(spark)
    publish.publish_gold(
        spark, _build_temp_gold(spark, data_dir), outlet, sinks=("sql",)
    )
    return gold.union_gold_tables(
        {name: outlet.database.read(spark, name) for name in gold.GOLD_TABLES}
    )


def sql_over_order_lines(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_ORDER_VALUE_SQL
) -> DataFrame:
    """Run SQL over ``order_lines`` and the sales tables. Defaults to monthly order value."""
    return views.query_lines(
        materialize(_load_order_lines(spark, data_dir), "order-lines"), statement
    )
