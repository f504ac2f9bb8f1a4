"""Catalogue history: price periods per product, and a master table of all products."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import year_and_month_of
from tallylake.functions.money import compute_revenue
from tallylake.history.changes import build_validity_periods
from tallylake.operators.baskets import basket_items
from tallylake.sinks.revised_table import DoubleBufferedTable
from tallylake.sources.snapshots import Snapshots

MASTER_SCHEMA = (
    "ProductID bigint, ProductName string, Price decimal(18,4), first_seen date, last_seen date, "
    "listed boolean"
)

# Deduplicate IDs within a snapshot by highest price, then greatest name. Nulls sort lowest.
_TIEBREAK_COLUMNS = "Price, ProductName"


def build_price_periods(products: Snapshots) -> DataFrame:
    """Return one row per product and period of consecutive snapshots with equal name and price."""
    deduplicated = (
        products.read_all()
        .filter("ProductID IS NOT NULL")
        .groupBy("ProductID", "ingestion_date")
        .agg(F.expr(f"max(struct({_TIEBREAK_COLUMNS})) AS entry"))
        .select("ProductID", "ingestion_date", "entry.*")
    )
    return build_validity_periods(
        deduplicated, products, ["ProductID"], ["ProductName", "Price"]
    )


def _to_master_records(catalogues: DataFrame) -> DataFrame:
    return catalogues.filter("ProductID IS NOT NULL").selectExpr(
        "ProductID",
        "ProductName",
        "Price",
        "ingestion_date AS first_seen",
        "ingestion_date AS last_seen",
        "true AS incoming",
    )


def _get_latest_records(records: DataFrame, latest_date: date | None) -> DataFrame:
    merged = records.groupBy("ProductID").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr(f"max(struct(last_seen, incoming, {_TIEBREAK_COLUMNS})) AS latest"),
    )
    is_listed = (F.col("latest.last_seen") == F.lit(latest_date)).alias("listed")
    return merged.select(
        "ProductID",
        "latest.ProductName",
        "latest.Price",
        "first_seen",
        "latest.last_seen",
        is_listed,
    )


def merge_catalogue(
    master: DoubleBufferedTable, catalogue: DataFrame, snapshot_date: date
) -> None:
    """Upsert a catalogue snapshot into the master table. Products are never deleted.

    New IDs are inserted, existing ones get the newer name and price, and missing ones are kept with
    ``listed`` set to false. The merge is idempotent and independent of snapshot order.
    """
    latest_date = max(
        snapshot_date.isoformat(), master.progress().get("newest_snapshot", "")
    )
    incoming = _to_master_records(
        catalogue.withColumn("ingestion_date", F.lit(snapshot_date))
    )
    existing = master.read().selectExpr("* EXCEPT (listed)", "false AS incoming")
    merged = _get_latest_records(
        incoming.unionByName(existing), date.fromisoformat(latest_date)
    )
    master.replace(merged, newest_snapshot=latest_date)


def build_master_catalogue(products: Snapshots) -> DataFrame:
    """Build the master table in one pass, equivalent to ``merge_catalogue`` on every snapshot."""
    return _get_latest_records(
        _to_master_records(products.read_all()), products.latest_date()
    )


def compute_revenue_at_last_known_prices(
    orders: DataFrame, master: DataFrame
) -> DataFrame:
    """Compute monthly revenue from a master catalogue, preserving sales of delisted products.

    ``delisted_revenue`` is the portion that would be lost using only the current catalogue.
    """
    return (
        basket_items(orders)
        .groupBy(*year_and_month_of(), "ProductID")
        .agg(F.expr("sum(Quantity) AS Quantity"), F.expr("count(*) AS items"))
        .join(master, "ProductID", "left")
        .withColumn("revenue", compute_revenue("Quantity", "Price"))
        .groupBy("year", "month")
        .agg(
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(if(listed, 0, revenue)) AS delisted_revenue"),
            F.expr("sum(if(Price IS NULL, items, 0)) AS unpriced_items"),
        )
    )
