"""History jobs run on the snapshots in a data directory. Tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.money import cast_decimals_to_double
from tallylake.history import changes, daily_sales, identity, products, restatement
from tallylake.operators.frames import create_empty_df
from tallylake.plans.silver import get_catalogue_snapshot
from tallylake.sinks.revised_table import DoubleBufferedTable
from tallylake.sources import tables
from tallylake.storage import read_table, create_scratch_dir

_BACKFILL_SCHEMA = (
    "ingestion_date date, catalogue_date date, year bigint, month bigint, revenue double, "
    "quantity bigint"
)
_RESTATEMENT_SCHEMA = (
    "year bigint, month bigint, revenue_before double, revenue_after double, order_effect double, "
    "catalogue_effect double"
)


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added or removed in each snapshot, matched by content rather than ID."""
    return changes.diff_order_snapshots(tables.order_snapshots(spark, data_dir))


def compact_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily order snapshots into a table that stores each unchanged order once."""
    path = f"{create_scratch_dir(spark, 'history')}/orders"
    changes.compact_orders(tables.order_snapshots(spark, data_dir), path)
    return read_table(spark, path)


def track_order_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every snapshot's orders an identity that is stable under renumbering and correction."""
    orders = tables.order_snapshots(spark, data_dir)
    path = create_scratch_dir(spark, "identities")
    for day in orders.dates:
        identity.add_snapshot(orders.read(day), day, path)
    empty_df = create_empty_df(spark, identity.IDENTITY_SCHEMA)
    return (
        read_table(spark, path).select(empty_df.columns) if orders.dates else empty_df
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's names and prices with their validity periods."""
    return cast_decimals_to_double(
        products.build_price_periods(tables.product_snapshots(spark, data_dir))
    )


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot and return the master catalogue. Delisted products keep their price."""
    snapshots = tables.product_snapshots(spark, data_dir)
    master = DoubleBufferedTable(
        spark, create_scratch_dir(spark, "master"), products.MASTER_SCHEMA
    )
    for day in snapshots.dates:
        products.merge_catalogue(master, snapshots.read(day), day)
    return cast_decimals_to_double(master.read())


def merge_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every orders snapshot and return daily sales with the date each row last changed."""
    orders = tables.order_snapshots(spark, data_dir)
    catalogues = tables.product_snapshots(spark, data_dir)
    catalogue_date = catalogues.latest_date()
    catalogue = get_catalogue_snapshot(catalogues, catalogue_date)
    path = create_scratch_dir(spark, "daily-sales")
    table = DoubleBufferedTable(spark, path, daily_sales.DAILY_SALES_SCHEMA)
    for day in orders.dates:
        daily_sales.merge_snapshot(
            table, orders.read(day), day, catalogue, str(catalogue_date)
        )
    return cast_decimals_to_double(table.read().drop("checksum"))


def backfill_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales as of each orders snapshot date."""
    orders = tables.order_snapshots(spark, data_dir)
    empty_df = create_empty_df(spark, _BACKFILL_SCHEMA)
    if not orders.dates:
        return empty_df
    path = create_scratch_dir(spark, "monthly-sales")
    restatement.backfill(orders, tables.product_snapshots(spark, data_dir), path)
    monthly_sales = read_table(spark, path).select(*empty_df.columns)
    return cast_decimals_to_double(monthly_sales)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in monthly revenue between the earliest and latest orders snapshots."""
    orders = tables.order_snapshots(spark, data_dir)
    if not orders.dates:
        return create_empty_df(spark, _RESTATEMENT_SCHEMA)
    catalogues = tables.product_snapshots(spark, data_dir)
    revenue_changes = restatement.compute_restatement(
        orders, catalogues, orders.dates[0], orders.dates[-1]
    )
    return cast_decimals_to_double(revenue_changes)


def sales_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue at the prices effective on each order date and at the latest prices."""
    orders = tables.orders(spark, data_dir)
    catalogues = tables.product_snapshots(spark, data_dir)
    return cast_decimals_to_double(
        restatement.compute_revenue_at_historic_prices(orders, catalogues)
    )


def sales_at_last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue at last known prices, and the portion from delisted products."""
    master = products.build_master_catalogue(tables.product_snapshots(spark, data_dir))
    return cast_decimals_to_double(
        products.compute_revenue_at_last_known_prices(
            tables.orders(spark, data_dir), master
        )
    )
