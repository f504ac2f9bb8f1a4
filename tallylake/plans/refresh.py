"""End-to-end pipeline: CSV files to Bronze, Silver, Gold and the published tables.

Every delivery is a full export, so each run is a full refresh of the previous output. This also
keeps recovery simple: rerun the job after any failure.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.errors import DeliveryRefused, FaultyBaskets, InputMissing
from tallylake.operators.frames import create_local_df
from tallylake.plans.bronze import StagedDelivery, to_utc, read_delivery, write_delivery
from tallylake.plans.gold import build_gold
from tallylake.plans.inventory import compute_sales_totals
from tallylake.plans.lake import Lake, Outlet, parquet_path
from tallylake.plans.publish import publish_gold
from tallylake.plans.silver import get_catalogue_snapshot, write_order_lines
from tallylake.session import run_with_prefetch
from tallylake.sources.csv_records import CsvOptions
from tallylake.sources.snapshots import Snapshots
from tallylake.storage import read_table

log = logging.getLogger(__name__)

PUBLISHED = "published"
STOPPED = "stopped"
REFUSED = "refused"
FAILED = "failed"
DELIVERY_PREFETCH_COUNT = 4
RUN_LOG_SCHEMA = (
    "run_id bigint, status string, served_run_id bigint, days bigint, revenue double, "
    "quantity bigint"
)


@dataclass(frozen=True)
class Run:
    """The ID, timestamp and input paths of one pipeline run."""

    run_id: int
    run_ts: datetime
    orders_path: str
    products_path: str | None


def refresh(
    spark: SparkSession,
    orders_path: str,
    products_path: str | None,
    lake: Lake,
    outlet: Outlet | None = None,
    *,
    publish: bool = True,
    run_ts: datetime | None = None,
    options: CsvOptions = CsvOptions(),
    require_products: bool = False,
    on_stored: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    """Run every stage on one delivery, and return row counts keyed by stage name.

    Without product files all revenue is 0, unless ``require_products`` makes that an error; older
    catalogue snapshots are not used. ``outlet`` defaults to ``output`` under the lake's root.
    ``on_stored`` is called with the name and row count of each Gold table as it is written.

    Raises ``InputMissing`` or ``DeliveryRefused`` before writing anything, or ``FaultyBaskets``
    after writing only Bronze. After these or any other error, the dashboard continues to serve
    the previously published data.
    """
    delivery = read_delivery(
        spark, orders_path, products_path, options, require_products
    )
    row_counts = _rebuild_lake(spark, delivery, lake, run_ts, options, on_stored)
    if publish:
        publish_gold(spark, lake.gold, outlet or Outlet.in_catalog(lake.output))
    return row_counts


def _rebuild_lake(
    spark: SparkSession,
    delivery: StagedDelivery,
    lake: Lake,
    run_ts: datetime | None,
    options: CsvOptions,
    on_stored: Callable[[str, int], None] | None = None,
) -> dict[str, int]:
    bronze_result = write_delivery(delivery, lake, run_ts)
    orders = Snapshots(spark, lake.bronze_orders).read(bronze_result.day)
    catalogue = get_catalogue_snapshot(
        Snapshots(spark, lake.bronze_products),
        bronze_result.day if bronze_result.products else None,
        options.product_id_type,
    )
    silver_counts = write_order_lines(orders, catalogue, lake.silver)
    return {
        "orders": bronze_result.orders,
        "products": bronze_result.products or 0,
        "malformed_baskets": silver_counts.malformed_baskets,
        "items": silver_counts.items,
        "order_lines": silver_counts.lines,
        **build_gold(spark, lake.silver, lake.gold, on_stored),
    }


def _log_and_classify_failure(run: Run, error: Exception) -> str:
    """Log a run's error and return the corresponding status."""
    if isinstance(error, InputMissing | DeliveryRefused | FaultyBaskets):
        status = STOPPED if isinstance(error, FaultyBaskets) else REFUSED
        log.warning("run %s is %s: %s", run.run_id, status, error)
        return status
    log.error("run %s failed", run.run_id, exc_info=error)
    return FAILED


def _process_backlog(
    spark: SparkSession,
    runs: Iterable[Run],
    options: CsvOptions,
    process: Callable[[Run, StagedDelivery], object],
) -> Iterator[tuple[Run, str | None]]:
    """Process deliveries oldest first, yielding each run with its failure status or None.

    Validation does not depend on the lake, so upcoming deliveries are prefetched.
    """

    def try_read(run: Run) -> tuple[StagedDelivery | None, str | None]:
        try:
            return (
                read_delivery(spark, run.orders_path, run.products_path, options),
                None,
            )
        except Exception as error:
            return None, _log_and_classify_failure(run, error)

    runs = sorted(runs, key=lambda run: (to_utc(run.run_ts), run.run_id))
    read_results = run_with_prefetch(
        spark, [partial(try_read, run) for run in runs], DELIVERY_PREFETCH_COUNT
    )
    for run, (delivery, failure) in zip(runs, read_results, strict=True):
        try:
            if delivery:
                process(run, delivery)
        except Exception as error:
            failure = _log_and_classify_failure(run, error)
        yield run, failure


def ingest_backlog(
    spark: SparkSession,
    runs: Iterable[Run],
    lake: Lake,
    options: CsvOptions = CsvOptions(),
) -> list[Run]:
    """Ingest each run's delivery into Bronze, oldest first, and return the runs not ingested."""

    def ingest(run: Run, delivery: StagedDelivery) -> None:
        write_delivery(delivery, lake, run.run_ts)

    return [
        run
        for run, failure in _process_backlog(spark, runs, options, ingest)
        if failure
    ]


def refresh_backlog(
    spark: SparkSession,
    runs: Iterable[Run],
    lake: Lake,
    outlet: Outlet,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Refresh once per run, oldest first, and return a log of the published state after each.

    ``status`` is ``published``, ``refused`` (nothing written), ``stopped`` (only Bronze written) or
    ``failed`` (any other error, which is logged). Failures do not block later runs. The other
    columns hold the last published run's ID and daily sales totals, or null if there is none yet.
    """

    def rebuild_and_publish(run: Run, delivery: StagedDelivery) -> None:
        _rebuild_lake(spark, delivery, lake, run.run_ts, options)
        publish_gold(spark, lake.gold, outlet)

    log_rows = []
    last_published = (None, None, None, None)
    for run, failure in _process_backlog(spark, runs, options, rebuild_and_publish):
        if not failure:
            daily_sales = read_table(
                spark, parquet_path(outlet.parquet, "sales_by_day")
            )
            last_published = (run.run_id, *compute_sales_totals(daily_sales).first())
        log_rows.append((run.run_id, failure or PUBLISHED, *last_published))
    return create_local_df(spark, log_rows, RUN_LOG_SCHEMA)
