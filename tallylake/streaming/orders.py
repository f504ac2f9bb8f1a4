"""Streaming jobs that ingest orders into Bronze, deduplicate them, or build priced order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallylake.functions.cells import null_if_missing
from tallylake.operators.lines import compute_item_sales, build_order_lines
from tallylake.schemas import (
    AMOUNT_TYPE,
    LINE_DETAIL_COLUMNS,
    ORDER_COLUMN_TYPES,
    ORDER_CONTENT_COLUMNS,
    PRICE_TYPE,
    to_ddl,
)
from tallylake.sources.tables import ORDER_EXPORT_COLUMN_TYPES, with_order_dates
from tallylake.streaming.jobs import AppendJob, LandingZone, StreamJob

# Built from the epoch, because formatting a timestamp would apply the session's time zone.
_UTC_NOW_SQL = """concat(replace(string(
    TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(current_timestamp()))
), ' ', 'T'), '+00:00')"""


class PricingJob(StreamJob):
    """A job that prices orders from a ``catalogue``. Invalid dates or baskets produce no lines."""

    input_schema = to_ddl(ORDER_EXPORT_COLUMN_TYPES)

    def __init__(
        self,
        spark: SparkSession,
        landing: LandingZone,
        folder: str,
        catalogue: DataFrame,
    ):
        super().__init__(spark, landing, folder)
        self.catalogue = catalogue

    def sales_of(self, batch_df: DataFrame) -> DataFrame:
        """Apply ``compute_item_sales`` to a micro-batch of exported orders."""
        return compute_item_sales(with_order_dates(batch_df), self.catalogue)


class OrderIngest(AppendJob):
    """Ingests every order record exactly once, flagging unparseable dates as ``rejected``."""

    input_schema = to_ddl(ORDER_EXPORT_COLUMN_TYPES)
    table_schema = f"{to_ddl(ORDER_EXPORT_COLUMN_TYPES | ORDER_COLUMN_TYPES)}, rejected boolean, ingestion_ts string"

    def writer(self) -> DataStreamWriter:
        derived_columns = {
            "products": null_if_missing("products"),
            "rejected": F.isnull("OrderDate"),
            "ingestion_ts": F.expr(_UTC_NOW_SQL),
        }
        return self.append(
            with_order_dates(self.arriving()).withColumns(derived_columns)
        )


class OrderLines(PricingJob, AppendJob):
    """Appends priced order lines, identifying each order by its source file and line number."""

    table_schema = (
        "file_name string, line_no bigint, OrderDate timestamp_ntz, CustomerID bigint, "
        f"ProductID bigint, ProductName string, Quantity bigint, Price {PRICE_TYPE}, Revenue {AMOUNT_TYPE}"
    )

    def writer(self) -> DataStreamWriter:
        return self.arriving().writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join each micro-batch separately, so that it is salted for its own hot product keys."""
        lines_df = build_order_lines(with_order_dates(batch_df), self.catalogue)
        self.append_batch(
            lines_df.select("file_name", "line_no", *LINE_DETAIL_COLUMNS), batch_id
        )


class DistinctOrders(AppendJob):
    """Deduplicates orders by content, keeping the first no matter how late a duplicate arrives.

    The state holds every order ever seen, so it is stored on disk in RocksDB.
    """

    stream_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    input_schema = to_ddl(ORDER_EXPORT_COLUMN_TYPES)
    table_schema = (
        "CustomerID bigint, EmployeeID bigint, order_date_text string, ShipperID bigint, "
        "products string"
    )

    def writer(self) -> DataStreamWriter:
        # dropDuplicates would send all duplicates of an order to one task; partial aggregation
        # merges them before the shuffle. The timestamp is fixed per batch and stable on replay.
        flagged_orders_df = (
            self.arriving()
            .withColumn("seen", F.current_timestamp())
            .groupBy(*ORDER_CONTENT_COLUMNS)
            .agg(F.expr("min(seen) = max(seen) AS is_new"))
            .withColumnRenamed("OrderDate", "order_date_text")
        )
        return flagged_orders_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self.append_batch(
                batch_df.filter("is_new").drop("is_new"), batch_id
            )
        )
