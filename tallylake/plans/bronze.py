"""Bronze: validate the delivered CSV files and write them as daily snapshots.

A delivery is accepted or rejected as a whole. Its files are parsed once into typed staging tables,
collecting validation metrics in the same pass; only then is the lake modified. A rerun on the same
UTC day overwrites that day's snapshots and leaves other days unchanged.
"""

import logging
from collections import ChainMap
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.errors import DeliveryRefused, InputMissing
from tallylake.operators.frames import create_local_df
from tallylake.plans.lake import Lake
from tallylake.quality.deliveries import (
    ACCEPTED,
    MISSING_COLUMNS_SQL,
    parse_and_check_products,
    with_validation_status,
)
from tallylake.schemas import (
    ID_TYPE_KEY,
    ORDER_COLUMN_TYPES,
    PRODUCT_COLUMN_TYPES,
    to_ddl,
)
from tallylake.session import run_concurrently
from tallylake.sinks.files import overwrite_partition
from tallylake.sources.csv_lines import open_files
from tallylake.sources.csv_records import (
    CsvOptions,
    find_extra_order_columns,
    parse_orders,
)
from tallylake.sources.extra_columns import alias_extra_columns
from tallylake.storage import Workspace

log = logging.getLogger(__name__)

_REJECTION_MESSAGES = {
    "orders_empty": "the order files hold no records",
    "invalid_date": "{bad_dates} of {order_rows} orders have a missing or unreadable OrderDate",
    "products_empty": "the product files hold no records",
    "missing_columns": "the product files lack {missing_columns}",
    "bad_cells": "{bad_rows} records have an unreadable id or price, or more cells than the header",
}
_REPORT_COLUMN_TYPES = {
    "order_rows": "bigint",
    "product_rows": "bigint",
    "bad_dates": "bigint",
    "bad_rows": "bigint",
    "missing_columns": "string",
}


@dataclass(frozen=True)
class StagedDelivery:
    """Validated orders and an optional catalogue, staged in ``work``."""

    orders: DataFrame
    products: DataFrame | None
    work: Workspace


@dataclass(frozen=True)
class IngestResult:
    """Date and row counts of the written snapshots; ``products`` is None without a catalogue."""

    day: date
    orders: int
    products: int | None


def to_utc(run_ts: datetime | None) -> datetime:
    """Convert the run timestamp to UTC, defaulting to now. Naive timestamps are treated as UTC."""
    if run_ts is None:
        return datetime.now(UTC)
    return run_ts.astimezone(UTC) if run_ts.tzinfo else run_ts.replace(tzinfo=UTC)


def _stage_orders(
    spark: SparkSession, path: str, options: CsvOptions, work: Workspace
) -> tuple[DataFrame, dict]:
    """Stage the orders and return them in the Bronze schema, with their validation metrics."""
    with open_files(spark, path, options.multiline) as lines:
        extra_columns = find_extra_order_columns(lines)
        records = parse_orders(lines.numbered_records(), options, extra_columns)
        staged, metrics = work.store_and_measure(
            records.drop(*lines.rows.columns),
            "orders",
            order_rows="count(*)",
            bad_dates="count_if(OrderDate IS NULL)",
            bad_rows="count_if(bad_cells)",
        )
    staged = staged.withMetadata("products", {ID_TYPE_KEY: options.product_id_type})
    return (
        staged.select(
            *ORDER_COLUMN_TYPES, *alias_extra_columns(extra_columns), "OrderID"
        ),
        metrics,
    )


def _stage_products(
    spark: SparkSession, path: str | None, options: CsvOptions, work: Workspace
) -> tuple[DataFrame | None, dict]:
    """Stage the catalogue and return it (None if there is no file) with its validation metrics."""
    if path is None or not storage.exists(spark, path):
        return None, {}
    with open_files(spark, path, options.multiline, numbered=False) as lines:
        checked, observation = storage.observe_metrics(
            parse_and_check_products(lines, options).drop("file_name", "line_text"),
            product_rows="count_if(is_record)",
            bad_rows="count_if(is_record AND bad_cells)",
            missing_columns=MISSING_COLUMNS_SQL,
        )
        return (
            work.store(
                checked.filter("is_record").select(*PRODUCT_COLUMN_TYPES), "products"
            ),
            observation.get,
        )


def _validate(spark: SparkSession, *source_metrics: dict) -> None:
    metrics = dict(
        ChainMap(*source_metrics),
        bad_rows=sum(source.get("bad_rows", 0) for source in source_metrics),
    )
    report = create_local_df(
        spark,
        [tuple(map(metrics.get, _REPORT_COLUMN_TYPES))],
        to_ddl(_REPORT_COLUMN_TYPES),
    )
    status = (
        with_validation_status(report, waived=["orders_missing"]).collect()[0].verdict
    )
    if status != ACCEPTED:
        raise DeliveryRefused(status, _REJECTION_MESSAGES[status].format(**metrics))


def _write_snapshot(df: DataFrame, path: str, run_ts: datetime) -> int:
    snapshot = df.withColumn(
        "ingestion_ts", F.lit(run_ts.isoformat(timespec="seconds"))
    )
    row_count = overwrite_partition(snapshot, path, "ingestion_date", run_ts.date())
    log.info(
        "stored %d rows as the snapshot of %s in %s", row_count, run_ts.date(), path
    )
    return row_count


def ingest_orders(
    spark: SparkSession,
    orders_path: str,
    bronze_path: str,
    run_ts: datetime | None = None,
    options: CsvOptions = CsvOptions(),
) -> int:
    """Ingest the order files as a snapshot and return its row count.

    ``OrderID`` is an order's 1-based position by file and line; an ``OrderID`` in the files is
    overwritten. All extra columns are kept as strings. Raises ``InputMissing`` or
    ``DeliveryRefused``.
    """
    with storage.workspace(spark, "delivery") as work:
        orders, metrics = _stage_orders(spark, orders_path, options, work)
        _validate(spark, metrics)
        return _write_snapshot(orders, bronze_path, to_utc(run_ts))


def ingest_products(
    spark: SparkSession,
    products_path: str,
    bronze_path: str,
    run_ts: datetime | None = None,
    options: CsvOptions = CsvOptions(),
) -> int | None:
    """Ingest the catalogue's ids, names and prices as a snapshot and return its row count.

    The catalogue is optional, so a missing file returns None. Raises ``DeliveryRefused``.
    """
    with storage.workspace(spark, "delivery") as work:
        products, metrics = _stage_products(spark, products_path, options, work)
        _validate(spark, metrics)
        return products and _write_snapshot(products, bronze_path, to_utc(run_ts))


def read_delivery(
    spark: SparkSession,
    orders_path: str,
    products_path: str | None,
    options: CsvOptions = CsvOptions(),
    require_products: bool = False,
) -> StagedDelivery:
    """Read and validate both inputs without modifying the lake.

    Raises ``InputMissing`` or ``DeliveryRefused``. A missing catalogue is an error only with
    ``require_products``.
    """
    has_products = products_path is not None and storage.exists(spark, products_path)
    if not storage.exists(spark, orders_path):
        raise InputMissing(f"no order files at {orders_path}")
    if require_products and not has_products:
        raise InputMissing(f"no product files at {products_path}")

    work = Workspace(spark, "delivery")
    try:
        (orders, order_metrics), (products, product_metrics) = run_concurrently(
            spark,
            partial(_stage_orders, spark, orders_path, options, work),
            partial(_stage_products, spark, products_path, options, work),
        )
        _validate(spark, order_metrics, product_metrics)
    except BaseException:
        work.release()
        raise
    return StagedDelivery(orders, products, work)


def write_delivery(
    delivery: StagedDelivery, lake: Lake, run_ts: datetime | None = None
) -> IngestResult:
    """Write both snapshots with one timestamp, so they share a date even if a run spans midnight.

    The delivery cannot be reused afterwards, because its staging workspace is released.
    """
    run_ts = to_utc(run_ts)

    def write_if_present(df: DataFrame | None, path: str) -> int | None:
        return None if df is None else _write_snapshot(df, path, run_ts)

    writes = [
        partial(write_if_present, delivery.orders, lake.bronze_orders),
        partial(write_if_present, delivery.products, lake.bronze_products),
    ]
    try:
        return IngestResult(
            run_ts.date(), *run_concurrently(delivery.orders.sparkSession, *writes)
        )
    finally:
        delivery.work.release()


def build_bronze(
    spark: SparkSession,
    orders_path: str,
    products_path: str | None,
    lake: Lake,
    run_ts: datetime | None = None,
    options: CsvOptions = CsvOptions(),
    require_products: bool = False,
) -> IngestResult:
    """Run the Bronze stage: ``read_delivery``, then ``write_delivery``."""
    delivery = read_delivery(
        spark, orders_path, products_path, options, require_products
    )
    return write_delivery(delivery, lake, run_ts)
