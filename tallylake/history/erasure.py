"""Erasure of customer IDs past the retention period. Sales figures are unaffected."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.operators.hot_keys import skew_join
from tallylake.plans.lake import Lake
from tallylake.session import run_concurrently
from tallylake.sinks.files import replace_folders, replace_table
from tallylake.sources.snapshots import Snapshots


@dataclass(frozen=True)
class ErasureResult:
    """Counts of erased customers and affected rows."""

    customers: int = 0
    bronze_rows: int = 0
    silver_rows: int = 0


def _nullify_customer_ids(df: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Set ``CustomerID`` to null for ``lapsed`` customers. Other columns may have any name."""
    packed = df.select("CustomerID", "OrderID", F.struct("*").alias("row"))
    lapsed_flags = lapsed.selectExpr("CustomerID", "true AS lapsed")
    retained_id = F.when(F.col("lapsed").isNull(), F.col("CustomerID"))
    return skew_join(
        packed, lapsed_flags, ["CustomerID"], spread_by=["OrderID"]
    ).select(
        *(
            (
                retained_id if field.name == "CustomerID" else F.col("row")[field.name]
            ).alias(field.name, metadata=field.metadata)
            for field in df.schema
        )
    )


def _erase_from_silver(spark: SparkSession, path: str, lapsed: DataFrame) -> int:
    if not storage.has_table(spark, path):
        return 0
    lines = storage.read_table(spark, path)
    lapsed_counts = (
        lines.groupBy("CustomerID").count().join(lapsed, "CustomerID", "left_semi")
    )
    affected_rows = lapsed_counts.agg(F.sum("count")).first()[0]
    if affected_rows:
        replace_table(_nullify_customer_ids(lines, lapsed), path)
    return affected_rows or 0


def erase_lapsed_customers(
    spark: SparkSession, lake: Lake, retention_days: int = 365
) -> ErasureResult:
    """Set ``CustomerID`` to null for lapsed customers in Silver and every orders snapshot.

    A customer has lapsed if their last order is more than ``retention_days`` before the latest
    snapshot. Each table is replaced in full, and only if it contains a lapsed ID. Silver is updated
    first because lapsed customers are identified from Bronze, so a rerun completes an interrupted
    run.
    """
    snapshots = Snapshots(spark, lake.bronze_orders)
    if not snapshots.dates:
        return ErasureResult()
    lapsed = (
        snapshots.read_all()
        .filter("CustomerID IS NOT NULL")
        .groupBy("CustomerID")
        .agg(
            F.expr("date(max(OrderDate)) AS last_order"),
            F.expr("count(*) AS orders"),
            F.expr("collect_set(ingestion_date) AS days"),
        )
        .filter(
            F.col("last_order")
            < snapshots.latest_date() - timedelta(days=retention_days)
        )
    )
    with storage.workspace(spark, "erasure") as scratch:
        lapsed, metrics = scratch.store_and_measure(
            lapsed, "lapsed", customers="count(*)", orders="coalesce(sum(orders), 0)"
        )
        silver_rows = _erase_from_silver(spark, lake.silver, lapsed)

        def erase_from_snapshot(snapshot_date: date) -> None:
            erased = _nullify_customer_ids(snapshots.read(snapshot_date), lapsed)
            replace_folders(erased, snapshots.path, "ingestion_date")

        affected_dates = lapsed.select(F.explode("days")).distinct().collect()
        run_concurrently(
            spark, *(partial(erase_from_snapshot, day) for (day,) in affected_dates)
        )
    return ErasureResult(metrics["customers"], metrics["orders"], silver_rows)
