"""Incremental updates to daily sales from order snapshots, without repricing every order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import day_of
from tallylake.functions.money import sales_aggregates
from tallylake.operators.hot_keys import sample_keys
from tallylake.operators.lines import compute_item_sales
from tallylake.sinks.revised_table import DoubleBufferedTable

DAILY_SALES_SCHEMA = "date date, revenue decimal(38,4), quantity bigint, changed_on date, checksum decimal(30,0)"


def merge_snapshot(
    table: DoubleBufferedTable,
    orders: DataFrame,
    snapshot_date: date,
    catalogue: DataFrame,
    catalogue_version: str,
) -> None:
    """Merge the ``orders`` snapshot for ``snapshot_date`` into the daily sales ``table``.

    Each stored day has an order-independent checksum of its baskets. Comparing checksums detects
    days with new, late, corrected or cancelled orders without parsing baskets or shuffling orders.
    Only those days are repriced and then upserted or deleted; all other rows are kept. A new
    ``catalogue_version`` invalidates every checksum.

    ``changed_on`` is the date of the last snapshot that inserted the day or changed one of its
    measures. Merging a snapshot older than the last one merged is a no-op.
    """
    if snapshot_date.isoformat() < table.progress().get("snapshot", ""):
        return
    existing = table.read()
    dated_orders = orders.select("OrderID", "OrderDate", "products", day_of())
    basket_hash = F.xxhash64("products", F.lit(catalogue_version)).cast("decimal(20,0)")
    checksums = dated_orders.groupBy("date").agg(F.sum(basket_hash).alias("checksum"))

    # Safe to broadcast: these tables have at most one row per day, regardless of order volume.
    unchanged = existing.join(F.broadcast(checksums), ["date", "checksum"], "left_semi")
    changed_days = checksums.join(
        F.broadcast(existing), ["date", "checksum"], "left_anti"
    )
    repriced = (
        compute_item_sales(
            dated_orders.join(F.broadcast(changed_days), "date"),
            catalogue,
            lambda: sample_keys(dated_orders),
        )
        .groupBy("date", "checksum")
        .agg(*sales_aggregates())
        .join(
            F.broadcast(existing.drop("checksum")),
            ["date", "revenue", "quantity"],
            "left",
        )
        .withColumn("changed_on", F.coalesce("changed_on", F.lit(snapshot_date)))
    )
    table.replace(unchanged.unionByName(repriced), snapshot=snapshot_date.isoformat())
