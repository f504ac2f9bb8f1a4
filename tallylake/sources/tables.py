"""Readers for the Parquet tables in a data directory, using the library's canonical column names.

``order_export``       the current orders, one row per CSV record, with file name and line number
``product_export``     the current catalogue, one row per CSV record
``order_snapshots``    Bronze orders: one full snapshot per ingestion date
``product_snapshots``  Bronze catalogues: one full snapshot per ingestion date
``delivery_runs``      the start time of each daily job run
``delivery_lines``     the raw text lines of each run's input files
"""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.cells import null_if_missing, parse_order_date, parse_price
from tallylake.operators.baskets import basket_items
from tallylake.operators.lines import compute_item_sales
from tallylake.operators.running import with_row_numbers_in_file_order
from tallylake.operators.sizing import repartition_small_scan
from tallylake.schemas import ORDER_COLUMN_TYPES, to_ddl
from tallylake.sources.snapshots import Snapshots

ORDER_EXPORT_COLUMN_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    **ORDER_COLUMN_TYPES,
    "OrderDate": "string",
}
PRODUCT_EXPORT_COLUMN_TYPES = {
    "ProductID": "bigint",
    "ProductName": "string",
    "SuppliersID": "bigint",
    "CategoryID": "bigint",
    "Unit": "string",
    "Price": "string",
}
DELIVERY_RUN_COLUMN_TYPES = {"run_id": "bigint", "run_ts": "timestamp_ntz"}
DELIVERY_LINE_COLUMN_TYPES = {
    "run_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def _read(
    spark: SparkSession, data_dir: str, table: str, column_types: dict[str, str]
) -> DataFrame:
    df = spark.read.schema(to_ddl(column_types).lower()).parquet(
        f"{data_dir}/{table}.parquet"
    )
    return df.toDF(*column_types)


def order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order export, with ``OrderDate`` as an unparsed string."""
    return _read(spark, data_dir, "order_export", ORDER_EXPORT_COLUMN_TYPES)


def with_order_dates(export_df: DataFrame) -> DataFrame:
    """Parse the exported ``OrderDate`` as a timestamp. Unparseable values become null."""
    return export_df.withColumn("OrderDate", parse_order_date("OrderDate"))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported orders with parsed dates, partitioned for exploding their baskets."""
    return with_order_dates(
        repartition_small_scan(order_export(spark, data_dir), "file_name", "line_no")
    )


def numbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders and assign ``OrderID``. This requires a shuffle, which most reports avoid."""
    return with_order_dates(
        with_row_numbers_in_file_order(order_export(spark, data_dir))
    )


def product_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalogue export, with ``Price`` as an unparsed string."""
    return _read(spark, data_dir, "product_export", PRODUCT_EXPORT_COLUMN_TYPES)


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported catalogue. Missing names and missing or unparseable prices become null."""
    return product_export(spark, data_dir).withColumns(
        {"ProductName": null_if_missing("ProductName"), "Price": parse_price("Price")}
    )


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``basket_items`` of the exported orders."""
    return basket_items(orders(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``compute_item_sales`` to the exported orders and catalogue."""
    return compute_item_sales(orders(spark, data_dir), catalogue(spark, data_dir))


def order_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Return a reader for the daily order snapshots."""
    return Snapshots(spark, f"{data_dir}/order_snapshots.parquet")


def product_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Return a reader for the daily catalogue snapshots."""
    return Snapshots(spark, f"{data_dir}/product_snapshots.parquet")


def delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per run of the daily job, with its start time in UTC."""
    return _read(spark, data_dir, "delivery_runs", DELIVERY_RUN_COLUMN_TYPES)


def delivery_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read the archived text lines of every run's ``"orders"`` or ``"products"`` files."""
    lines = _read(spark, data_dir, "delivery_lines", DELIVERY_LINE_COLUMN_TYPES)
    return lines.filter(lines["dataset"] == dataset).drop("dataset")
