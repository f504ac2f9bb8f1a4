"""Streaming jobs over Bronze snapshots, which are full rather than incremental loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.dates import year_and_month_of
from tallylake.functions.money import safe_divide, sales_aggregates
from tallylake.operators.lines import compute_item_sales
from tallylake.schemas import AMOUNT_TYPE, PRICE_TYPE
from tallylake.sinks.revised_table import DoubleBufferedTable
from tallylake.streaming.jobs import AppendJob, UpsertJob, is_replay
from tallylake.streaming.orders import PricingJob


class SnapshotSales(PricingJob, UpsertJob):
    """Maintains monthly sales for the latest orders snapshot, which may span several batches.

    A snapshot is identified by ``ingestion_date`` and ``ingestion_ts``, so a rerun of the same day
    counts as newer. Rows from a newer snapshot overwrite the table, further rows from the current
    one are added to the totals, and rows from an older one are skipped without being parsed.
    """

    input_schema = (
        "OrderID bigint, OrderDate timestamp_ntz, products string, ingestion_date date, "
        "ingestion_ts string"
    )
    table_schema = f"ingestion_date date, year bigint, month bigint, revenue {AMOUNT_TYPE}, quantity bigint"
    # A rerun removes the files that it supersedes, which the stream may have listed already.
    stream_settings = {"spark.sql.files.ignoreMissingFiles": "true"}

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_id = F.expr("concat(ingestion_date, ' ', coalesce(ingestion_ts, ''))")
        latest_id = batch_df.select(F.max(snapshot_id)).first()[0]
        stored_id = self.table.progress().get("snapshot", "")
        if latest_id is None or latest_id < stored_id:
            return
        sales_df = compute_item_sales(
            batch_df.filter(snapshot_id == latest_id), self.catalogue
        ).select("ingestion_date", *year_and_month_of(), "revenue", "quantity")
        if latest_id == stored_id:
            sales_df = sales_df.unionByName(self.table.read())
        totals_df = sales_df.groupBy("ingestion_date", "year", "month").agg(
            *sales_aggregates()
        )
        self.table.replace(totals_df, batch_id=batch_id, snapshot=latest_id)


class PriceAlerts(AppendJob):
    """Appends an alert when a catalogue snapshot changes a product's last known price.

    Snapshots must arrive complete and in date order; a batch may contain several. A product's price
    in a snapshot is the maximum across its rows, and its first price raises no alert.
    """

    input_schema = f"ProductID bigint, Price {PRICE_TYPE}, ingestion_date date"
    table_schema = (
        "ProductID bigint, ingestion_date date, previous_date date, "
        f"old_price {PRICE_TYPE}, new_price {PRICE_TYPE}, change_ratio double"
    )

    def writer(self) -> DataStreamWriter:
        return self.arriving().writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write alerts before updating the known prices, so a replay produces the same alerts."""
        known_prices = DoubleBufferedTable(
            self.spark, f"{self.folder}/known-prices", self.input_schema
        )
        if is_replay(known_prices, batch_id):
            return
        product_window = Window.partitionBy("ProductID").orderBy("ingestion_date")
        history_df = (
            batch_df.dropna()
            .groupBy("ProductID", "ingestion_date")
            .agg(F.expr("max(Price) AS Price"))
            .unionByName(known_prices.read())
            .select(
                "*",
                F.lag("ingestion_date").over(product_window).alias("previous_date"),
                F.lag("Price").over(product_window).alias("old_price"),
                F.lead("ingestion_date").over(product_window).alias("next_date"),
            )
            .persist()
        )
        alerts_df = history_df.filter("Price != old_price").select(
            "ProductID",
            "ingestion_date",
            "previous_date",
            "old_price",
            F.expr("Price AS new_price"),
            safe_divide(F.expr("Price - old_price"), F.col("old_price")).alias(
                "change_ratio"
            ),
        )
        try:
            self.append_batch(alerts_df, batch_id)
            known_prices.replace(
                history_df.filter("next_date IS NULL"), batch_id=batch_id
            )
        finally:
            history_df.unpersist()
